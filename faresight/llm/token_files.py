"""Compact binary storage for a tokenized corpus, with random access to individual tokens.

A store is a folder of ``data/*.dac`` files and a Parquet ``manifest`` listing them. Tasks write the
files under unique names, and Spark commits the manifest. Orphan files from failed or duplicate task
attempts are therefore never listed, and a store without a manifest is uncommitted.

Each file is a sequence of little-endian 64-bit words:

    "DACTOKS1"; the document count n; n document ids; n null flags for those ids;
    n + 1 document boundary offsets; all token ids, encoded with ``direct_codes``
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, shiftright, xxhash64

from faresight.llm.batches import TextBatch
from faresight.llm.direct_codes import WORD, DirectCode, encode
from faresight.llm.prefix_sums import shuffle_partitions, with_global_offsets
from faresight.llm.shared_files import open_filesystem
from faresight.llm.tokenizer import TOKEN_ID, Tokenizer, select_id_and_text
from faresight.sources.folders import Folder

_MAGIC = np.frombuffer(b"DACTOKS1", WORD)
_PAGE_WORDS = 512
# Lookups are joined to files on bins of 2 ** 20 positions, turning a range join into an equi-join.
_STRETCH_BITS = 20


class TokenStore:
    """A token store in the folder ``path``, which must be accessible from all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = Folder(spark, path).uri

    def write(
        self, docs: DataFrame, tokenizer: Tokenizer, tokens_per_file: int = 1 << 22
    ) -> None:
        """Tokenize all texts and write their token ids in ``doc_id`` order. Never overwrites.

        Null text is treated as empty. Documents are never split across files, and a file rolls over
        soon after reaching ``tokens_per_file``. Null ids sort first, ties are broken by a hash of
        the text, and duplicate rows are preserved. Empty input creates an empty store. Other
        columns are ignored.
        """
        path = self._path
        if Folder(self._spark, f"{path}/manifest").exists():
            raise FileExistsError(f"{path} already holds a token store")

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start = 0
            for doc_ids, token_ids in _batch_documents(
                tokenizer.encode(batches), tokens_per_file
            ):
                n_tokens = len(token_ids.data) // TOKEN_ID.itemsize
                file_name = _write_file(path, doc_ids, token_ids)
                yield pa.record_batch(
                    {"file": [file_name], "start": [start], "n_tokens": [n_tokens]}
                )
                start += n_tokens

        # Including the hash spreads the rows of a skewed id across multiple partitions.
        sort_keys = ("doc_id", xxhash64("text"))
        sorted_docs = (
            select_id_and_text(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        files = sorted_docs.mapInArrow(
            write_files, "file string, start bigint, n_tokens bigint"
        )
        with_global_offsets(files, "start", col("n_tokens")).write.parquet(
            f"{path}/manifest"
        )

    def manifest(self) -> DataFrame:
        """Return one row per ``file`` with its global token offset ``start`` and ``n_tokens``."""
        return self._spark.read.parquet(f"{self._path}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global token offset ``start`` and token ``ids``."""
        path = self._path

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_filesystem(path).open_input_file(entry["file"]) as source:
                    doc_ids, token_ids = TokenFile(source).read()
                starts = entry["start"] + token_ids.bounds[:-1] // TOKEN_ID.itemsize
                columns = [doc_ids, starts, token_ids.to_arrow().cast(pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "start", "ids"])

        files = self.manifest().repartition(shuffle_partitions(self._spark))
        return files.mapInArrow(read_files, "doc_id bigint, start bigint, ids binary")

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``, dropping any that are out of range."""
        path = self._path

        def look_up_tokens(group: pa.Table) -> pa.Table:
            offsets = group["position"].to_numpy() - group["start"][0].as_py()
            with open_filesystem(path).open_input_file(
                group["file"][0].as_py()
            ) as source:
                token_ids = TokenFile(source).take(offsets)
            return pa.table(
                {"position": group["position"], "token_id": token_ids.astype(np.int64)}
            )

        first_pos = col("start")
        last_pos = col("start") + col("n_tokens") - 1
        bins = sequence(
            *(shiftright(pos, _STRETCH_BITS) for pos in (first_pos, last_pos))
        )
        return (
            positions.select(col("position").cast("bigint").alias("position"))
            .distinct()
            .withColumn("stretch", shiftright("position", _STRETCH_BITS))
            .join(self.manifest().withColumn("stretch", explode(bins)), "stretch")
            .filter(col("position").between(first_pos, last_pos))
            .groupBy("stretch", "file")
            .applyInArrow(look_up_tokens, "position bigint, token_id bigint")
        )


class TokenFile:
    """Reader for a single open token file, suitable for use in a training data loader."""

    def __init__(self, source: pa.NativeFile):
        self._words = _FileWordArray(source)
        magic, self._n_docs = self._words[0:2].tolist()
        if magic != _MAGIC[0]:
            raise ValueError("this is not a token file")
        self._code = DirectCode(self._words, 3 * self._n_docs + 3)

    def take(self, offsets: np.ndarray) -> np.ndarray:
        """Return the token ids at the given token offsets in this file, reading only the pages needed."""
        return self._code.take(offsets)

    def read(self) -> tuple[pa.Array, TextBatch]:
        """Read the ``doc_id`` and token ids of every document."""
        doc_table = self._words[2 : 3 * self._n_docs + 3].view(np.int64)
        doc_ids, is_null, offsets = np.split(
            doc_table, [self._n_docs, 2 * self._n_docs]
        )
        token_ids = TextBatch(
            self._code.decode().view(np.uint8), offsets * TOKEN_ID.itemsize
        )
        return pa.array(doc_ids, mask=is_null == 1), token_ids


class _FileWordArray:
    """An array-like view of a file as 64-bit words, read on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source

    def __getitem__(self, index: slice | np.ndarray) -> np.ndarray:
        if isinstance(index, slice):
            size = index.stop - index.start
            start = index.start
            data = self._source.read_at(size * WORD.itemsize, start * WORD.itemsize)
            return np.frombuffer(data, WORD)
        page_starts, page_idx = np.unique(
            index - index % _PAGE_WORDS, return_inverse=True
        )
        pages = [self[start : start + _PAGE_WORDS] for start in page_starts.tolist()]
        words = np.concatenate([np.empty(0, WORD), *pages])
        return words[page_idx * _PAGE_WORDS + index % _PAGE_WORDS]


def _batch_documents(
    batches: Iterator[tuple[pa.Array, TextBatch]], target_tokens: int
) -> Iterator[tuple]:
    """Buffer tokenized batches, flushing on reaching ``target_tokens`` and at the end of input."""
    doc_ids, token_ids, n_tokens = [], [], 0
    for batch_doc_ids, batch_token_ids in batches:
        doc_ids.append(batch_doc_ids)
        token_ids.append(batch_token_ids.to_arrow())
        n_tokens += len(batch_token_ids.data) // TOKEN_ID.itemsize
        if n_tokens >= target_tokens:
            yield pa.concat_arrays(doc_ids), TextBatch.of(pa.concat_arrays(token_ids))
            doc_ids, token_ids, n_tokens = [], [], 0
    if doc_ids:
        yield pa.concat_arrays(doc_ids), TextBatch.of(pa.concat_arrays(token_ids))


def _write_file(path: str, doc_ids: pa.Array, token_ids: TextBatch) -> str:
    offsets = token_ids.bounds // TOKEN_ID.itemsize
    header = np.concatenate(
        [[len(doc_ids)], doc_ids.fill_null(0), doc_ids.is_null(), offsets]
    )
    store_fs = open_filesystem(path)
    file_name = f"data/{uuid.uuid4().hex}.dac"
    store_fs.create_dir("data")
    with store_fs.open_output_stream(file_name) as sink:
        for section in (
            _MAGIC,
            header.astype("<i8"),
            encode(token_ids.data.view(TOKEN_ID)),
        ):
            sink.write(section)
    return file_name
