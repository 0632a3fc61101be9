import subprocess
import sys

from pyspark import cloudpickle

from faresight.llm import licenses, quality, repeats, simhash, token_files, toxicity
from faresight.llm.tokenizer import Tokenizer


def test_executor_code_unpickles_without_package_installed(tmp_path):
    executor_objects = [
        licenses._LicenseScanner,
        quality._compute_statistics,
        repeats._DuplicateSpanSearch,
        simhash.SimHashSettings(),
        token_files.TokenFile,
        toxicity.ToxicitySettings(),
        Tokenizer,
    ]
    unpickle_script = "import pickle, sys; sys.modules['faresight'] = None; pickle.load(sys.stdin.buffer)"
    command = [sys.executable, "-c", unpickle_script]
    subprocess.run(
        command, input=cloudpickle.dumps(executor_objects), cwd=tmp_path, check=True
    )
