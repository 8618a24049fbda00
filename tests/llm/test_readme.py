"""Test that the README example for the corpus operators runs as written."""

import re
from pathlib import Path

from tests.llm.support import tokenizer_path
from tests.support import shared_data_dir


def test_readme_example_runs(spark, tmp_path):
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```py\n(.*?)```", readme, flags=re.DOTALL)
    namespace = {
        "spark": spark,
        "data_dir": shared_data_dir("sf0.001"),
        "tokenizer_file": tokenizer_path("byte_bpe_50k.json"),
        "output_dir": str(tmp_path / "shards"),
    }
    exec(example, namespace)
    assert (
        spark.read.parquet(namespace["output_dir"])
        .filter("size(token_ids) > 0")
        .select("shard")
        .distinct()
        .count()
        == 16
    )
