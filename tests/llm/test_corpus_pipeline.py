"""End-to-end tests for the corpus pipeline on a synthetic dataset."""

import os
import shutil
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from lanewise.llm.minhash import shingle_sets
from lanewise.sources.workspace import materialize
from tests.llm.corpora import (
    documents,
    replace_random_words,
    random_words,
    random_text,
    with_clashing_columns,
)
from tests.support import to_tuples

ITEM = random_text(30, "item")
STORY = random_words(200, "story")
# (doc_id, text, stage expected to drop the row). All text, including the insults, is synthetic.
SYNTHETIC_DOCS = [
    *((doc_id, random_text(40, doc_id), None) for doc_id in range(60)),
    *(
        (doc_id, f"{random_text(40, doc_id)} you idiot", "toxicity")
        for doc_id in range(60, 80)
    ),
    (100, "Said Twice", "exact_dedup"),
    (101, "said twice", None),
    (102, None, "exact_dedup"),
    (103, "", None),
    (104, " ".join(STORY), None),
    (105, replace_random_words(STORY, 2, 1), "near_dedup"),
    (None, replace_random_words(STORY, 2, 2), "near_dedup"),
    (106, f"{random_text(50, 'before')} {ITEM}", "decontamination"),
    (107, random_text(60_000, "long").replace("i", "e"), None),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text, "source": None}
            for doc_id, text, _ in SYNTHETIC_DOCS + SYNTHETIC_DOCS[:3]
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": int(stage == "toxicity")}
            for doc_id, _, stage in SYNTHETIC_DOCS[:80]
        ],
        "benchmark": [{"item_id": 1, "text": ITEM}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), path / f"{name}.parquet")
    return str(path)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, folder):
    docs, remaining = (
        with_clashing_columns(documents(spark, SYNTHETIC_DOCS + SYNTHETIC_DOCS[:3])),
        SYNTHETIC_DOCS,
    )
    for name, stage in corpus_pipeline.STAGES:
        result, remaining = materialize(stage(spark, docs, folder)), [
            case for case in remaining if case[2] != name
        ]
        assert result.dtypes[: len(docs.columns)] == docs.dtypes
        assert set(to_tuples(result.select("doc_id", "text"))) == {
            case[:2] for case in remaining
        }
        docs = result
    rows = docs.collect()
    assert len(rows) == len(remaining) and all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in rows
    )


def test_pipeline_handles_empty_documents_table(spark, folder, tmp_path):
    shutil.copytree(folder, tmp_path, dirs_exist_ok=True)
    pq.write_table(
        pq.read_table(f"{folder}/documents.parquet")[:0], tmp_path / "documents.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns
        == ["doc_id", "text", "source", "token_ids", "n_tokens", "round_trips"]
        and result.isEmpty()
    )


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys, pyarrow; print(len(pickle.load(sys.stdin.buffer)(pyarrow.array(['a b c']), 2)[0]))"
    paths = [path for path in sys.path if not Path(path, "lanewise").exists()]
    process = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(shingle_sets),
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": os.pathsep.join(paths)},
        capture_output=True,
    )
    assert process.stdout.strip() == b"2", process.stderr
