import random
from collections import Counter

import corpus_pipeline
from ledgerloom.llm.byte_bpe import decode_ids
from ledgerloom.llm.frames import resolve_tokenizer_path
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.queries import BYTE_VOCABULARY
from ledgerloom.session import create_local_df
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(9)
    clean_texts = {
        doc_id: generate_text(rng, 120, "aa" if doc_id % 2 else "bb")
        for doc_id in range(200)
    }
    rows = [
        (doc_id, text, "aa" if doc_id % 2 else "bb", "web" if doc_id < 170 else "books")
        for doc_id, text in clean_texts.items()
    ]
    # The credential is a fake test value.
    text_before_secret = generate_text(rng, 200)
    long_text = generate_text(rng, 400_000)
    rows += [
        (200, generate_text(rng, 120, "cc"), None, "web"),
        (201, None, None, None),
        (202, "", "aa", "web"),
        (203, clean_texts[1] + " kakaka", "aa", "web"),
        (3, clean_texts[3], "aa", "web"),
        (204, f"{text_before_secret} password=k4k4m1m1n4n4t0t0", None, None),
        (None, long_text, "aa", "web"),
    ]
    docs_df = create_local_df(
        spark, [(*row, row[1] and len(row[1]) or None) for row in rows], DOCUMENT_SCHEMA
    )
    docs_df = with_conflicting_columns(
        docs_df, "score", "rejected", "position", "epoch", "token_ids"
    )

    stage_outputs = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / stage_name))
        stage_outputs[stage_name] = spark.read.parquet(str(tmp_path / stage_name))
        assert (
            stage_name == "byte_bpe"
            or stage_outputs[stage_name].dtypes == docs_df.dtypes
        )
        docs_df = stage_outputs[stage_name]

    def count_doc_ids(stage_name: str) -> Counter:
        return Counter(
            row.doc_id for row in stage_outputs[stage_name].select("doc_id").collect()
        )

    expected = {**clean_texts, 204: f"{text_before_secret} [SECRET]", None: long_text}
    assert count_doc_ids("language_id") == Counter([*expected, 203, 3])
    assert count_doc_ids("jaccard_join") == Counter(expected.keys())
    for row in stage_outputs["secret_scan"].collect():
        assert (row.text, row.n_chars, row.score) == (
            expected[row.doc_id],
            len(row.text),
            "extra",
        ) and row.lang

    final_rows = (
        decode_ids(docs_df, resolve_tokenizer_path(BYTE_VOCABULARY))
        .drop("token_ids")
        .orderBy("position")
        .collect()
    )
    schedule_df = mix_sources(stage_outputs["secret_scan"]).select("position", "doc_id")
    assert [(row.position, row.doc_id) for row in final_rows] == sorted(
        schedule_df.collect()
    )
    assert {row.doc_id: row.decoded.decode() for row in final_rows} == expected
    assert all(row.round_trip for row in final_rows)
    assert sum(row.source == "books" for row in final_rows) > 45


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_local_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
