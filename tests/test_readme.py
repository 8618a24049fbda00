"""Tests that the Python examples in the README run as written."""

import re
from pathlib import Path


def test_examples(spark, data_folders, monkeypatch):
    monkeypatch.setattr("reelwright.session.build_session", lambda: spark)
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    namespace = {"data_dir": data_folders["awkward"]}
    for example in re.findall(r"```python\n(.*?)```", readme, flags=re.DOTALL):
        exec(example, namespace)
    assert namespace["rated"].count() > 0
