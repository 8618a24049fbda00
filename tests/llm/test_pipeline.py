"""Test that each corpus pipeline stage is applied to the previous stage's output."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from reelwright.filesystem import glob_paths
from reelwright.llm.queries import TOKENIZER_FILE
from reelwright.scratch import materialize, get_shared_folder
from tests.llm.support import (
    DOCUMENTS,
    LABELS,
    make_edge_case_documents,
    prose,
    tokenizer_path,
)
from tests.support import make_df, rows


@pytest.fixture
def folder(spark, tmp_path):
    tokenizer_path(TOKENIZER_FILE)
    make_df(
        spark, LABELS, [(n, 1, int(n >= 180)) for n in range(0, 200, 2)]
    ).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_drops_toxic_and_duplicate_texts_then_mixes_and_tokenizes(spark, folder):
    # The insults are synthetic test data.
    texts = [
        prose(n, 100) + " you stupid loser, idiot" * (n >= 180) for n in range(200)
    ]
    texts += [texts[0].replace(" ", "\t"), texts[1] + " more"]
    docs = [
        (n, text, "en", "small" if n < 60 else "large") for n, text in enumerate(texts)
    ]
    make_df(spark, DOCUMENTS, docs).write.parquet(f"{folder}/documents.parquet")
    list_scratch_paths = partial(
        glob_paths, spark, f"{get_shared_folder(spark)}/reelwright/*"
    )
    paths_before = set(list_scratch_paths())
    result = corpus_pipeline.run(spark, folder).collect()
    assert len(set(list_scratch_paths()) - paths_before) == 1
    copy_counts = Counter(row.doc_id for row in result)
    assert max(copy_counts) < 180 and all(
        len(row.token_ids) == row.n_tokens >= 100 for row in result
    )
    assert Counter((n < 60, copy_counts[n]) for n in range(180)) == {
        (True, 2): 60,
        (False, 1): 60,
        (False, 0): 60,
    }


@pytest.mark.parametrize("row_count", [0, 100])
def test_every_stage_handles_edge_case_rows(spark, folder, row_count):
    docs = input_df = materialize(make_edge_case_documents(spark).limit(row_count))
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes and set(rows(docs)) <= set(rows(input_df))
    assert rows(final_stage(spark, docs, folder).select("doc_id")) == rows(
        docs.select("doc_id")
    )
    assert docs.isEmpty() == (row_count == 0)
