"""Test each stage of the corpus pipeline. The injected junk and toxic texts are synthetic."""

import subprocess
import sys
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import shared_data_dir
from tierhouse.llm import jobs
from tierhouse.llm.__main__ import main
from tierhouse.llm.common.tables import materialize_and_free_shuffle

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_removes_only_its_target_documents(spark, frame, tmp_path):
    texts = {n: prose(n, 200) for n in range(300)}
    junk = {n: " | ".join(prose(n).upper().split()) for n in range(300, 320)}
    toxic = {n: prose(n, 60) + " Ka idiot scum moron." for n in range(320, 350)}
    duplicates = {
        n: replace_random_words(texts[n % 5], n % 2, n) for n in range(350, 380)
    }
    all_texts = texts | junk | toxic | duplicates
    rows = [
        (n, text, "aa", "books" if n % 4 else "web") for n, text in all_texts.items()
    ]
    labels = [(n, int(n not in junk), int(n in toxic)) for n in all_texts if n % 3]
    frame(labels, LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")

    docs, ids = (
        with_conflicting_columns(
            frame(rows + make_edge_case_documents(), DOCUMENT_SCHEMA)
        ),
        {},
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_and_free_shuffle(stage(spark, docs, str(tmp_path)), name)
        ids[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert ids["quality"].keys() & all_texts.keys() == all_texts.keys() - junk.keys()
    assert ids["quality"].keys() - ids["toxicity"].keys() == toxic.keys()
    assert ids["toxicity"].keys() - ids["near_dedup"].keys() == duplicates.keys()
    assert set(ids["near_dedup"].values()) == {1}
    assert {None, -4, -7, -8} <= ids["near_dedup"].keys()
    assert {ids["mixing"][n] for n in texts if n % 4} == {0, 1}
    assert ids["mixing"][-4] in (1, 2)
    assert min(ids["mixing"][n] for n in texts if n % 4 == 0) >= 2
    assert ids["sentencepiece"] == {
        n: jobs.SEGMENTATIONS * k for n, k in ids["mixing"].items()
    }
    assert docs.agg(F.bool_and("round_trip")).first()[0]


def test_empty_corpus_produces_empty_output(spark, frame, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    frame([], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_pipeline_runs_without_library_installed_on_executors(tmp_path, monkeypatch):
    monkeypatch.delenv("PYTHONPATH", raising=False)
    script = f"""if True:
        import sys
        sys.path.append({str(Path(corpus_pipeline.__file__).parent)!r})
        import corpus_pipeline
        from tierhouse.session import start_session
        chosen = {{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}}
        spark = start_session("pipeline", chosen | {{"spark.master": "local[2]"}})
        assert corpus_pipeline.run(spark, {shared_data_dir("sf0.001")!r}).count() > 300
    """
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=600
    )


def test_job_runs_from_command_line(spark, data_dir, corpus, tmp_path):
    main(["licence_report", f"--data-dir={data_dir}", f"--output={tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(corpus)
