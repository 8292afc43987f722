"""Stage-by-stage tests for the corpus pipeline. The low-quality documents and benchmark leaks are synthetic."""

from collections import Counter

import corpus_pipeline
from stoplake.llm import sharding, tables
from stoplake.workspace import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, write_corpus
from tests.support import collect_tuples


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    item = generate_text(77, 30)
    clean_rows = [
        (100 + n, generate_text(100 + n, 150), "abc"[n % 3]) for n in range(90)
    ]
    low_quality_rows = [
        (200 + n, generate_text(200 + n, 80).upper().replace(" ", "!!! ### "), "a")
        for n in range(12)
    ]
    duplicate_rows = [
        (300, clean_rows[0][1], "b"),
        (301, clean_rows[1][1].replace(" ", "\n"), None),
    ]
    contaminated_row = (
        400,
        f"{generate_text(400, 90)} {item} {generate_text(401, 90)}",
        "c",
    )
    data_dir = write_corpus(
        spark,
        tmp_path,
        [
            *EDGE_CASE_ROWS,
            *clean_rows,
            *low_quality_rows,
            *duplicate_rows,
            contaminated_row,
        ],
        [item, None],
    )

    docs_df = tables.documents(spark, data_dir)
    input_dtypes = docs_df.dtypes
    ids_by_stage = [Counter(row[0] for row in collect_tuples(docs_df))]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        ids_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_tuples(docs_df.select("doc_id")))
        )

    raw, filtered, deduplicated, decontaminated, mixed, sharded = ids_by_stage
    assert raw - filtered == Counter([1, 2, 3, None, *range(200, 212)])
    assert filtered - deduplicated == Counter([4, 300, 301])
    assert deduplicated - decontaminated == Counter([400])
    assert mixed <= decontaminated + decontaminated and all(
        mixed[n] == 2 for n, _, source in clean_rows if source != "a"
    )
    assert sharded == mixed and docs_df.columns[-3:] == list(sharding.PLACEMENT_COLUMNS)


def test_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, tmp_path, [], [generate_text(1, 20)])
    )
    assert result_df.isEmpty() and "shard" in result_df.columns
