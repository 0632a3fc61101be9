"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from faresight.sources.small import create_local_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "ka lo mi ne ru sta po gü é ñi ver dun tha el os bre qui zo wan fy".split()


def generate_text(seed, n_words):
    """Generate random words, twelve per line. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    padded_rows = [(*row, "en", "src0")[:4] for row in rows]
    return create_local_dataframe(
        spark,
        [(*row, row[1] and len(row[1]) or 0) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )


def collect_sorted_rows(df, *columns):
    """Collect the given columns as tuples in a deterministic, null-safe order."""
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows):
    return sorted(rows, key=repr)


def uses_python_worker(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return bool(re.search("Python|Arrow|Pandas", plan))


# Covers nulls in each column, empty, blank and long texts, ties, duplicate rows and duplicate IDs.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 80), "en", "src0"),
    (1, generate_text(1, 80), "en", "src0"),
    (1, generate_text(2, 70), "en", "src5"),
    (2, generate_text(1, 80), "de", "src0"),
    (3, None, "en", "src0"),
    (4, "", "en", None),
    (5, " \t\n\x0b\x0c\r ", None, "src1"),
    (6, "Word", "fr", "src1"),
    (7, "ÄÖ 漢字\u00a0x\u2003y 🚕🚕 \0 #*$%&|<> İ", "fr", "src1"),
    (8, generate_text(3, 30_000), "en", "src0"),
    (9, "a" * 70_000, "en", "src0"),
    (None, generate_text(2, 70), "en", "src0"),
    (None, generate_text(4, 60), "en", "src0"),
    (None, None, None, None),
    (-(2**63), generate_text(5, 60), "es", "src19"),
    (2**63 - 1, generate_text(5, 60) + " " + generate_text(6, 60), "es", "src19"),
]
