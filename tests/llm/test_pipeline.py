"""End-to-end pipeline tests on synthetic documents that exercise every stage."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.made_up import SYLLABLES, replace_random_words, prose
from tests.support import collect_by_key

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, topic int, score string"
BOILERPLATE_TEXT = "kami tora suneho"


def documents():
    languages = list(SYLLABLES)
    texts = {n: (prose(n, 150, languages[n % 3]), languages[n % 3]) for n in range(120)}
    texts |= {
        n: (f"{texts[n][0]}\n{BOILERPLATE_TEXT}", texts[n][1]) for n in range(60, 120)
    }
    texts |= {
        200: (None, "aa"),
        201: ("", None),
        202: ("12 34", "bb"),
        203: (prose(203, 150, "bb"), None),
    }
    texts |= {
        300: (replace_random_words(texts[3][0], 0, 1), "aa"),
        **{n: texts[6] for n in range(301, 331)},
    }
    rows = [
        (n, text, lang, "large" if n % 2 else f"s{n % 11}", 0, 5, "own")
        for n, (text, lang) in texts.items()
    ]
    return [
        *rows,
        rows[9],
        (None, prose("no id"), "aa", "large", 0, 5, "own"),
        (204, prose(204), "aa", *[None] * 4),
    ]


def test_each_stage_processes_previous_stage_output(spark, table, tmp_path):
    source_df = table(DOCUMENT_SCHEMA, documents())
    source_df.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs)

    identified, stripped = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs[:2]
    )
    assert (
        identified.keys()
        == stripped.keys()
        == {row[0] for row in documents()} - {200, 201, 202}
    )
    assert identified[203].lang == "bb"
    for doc_id, row in stripped.items():
        assert (row.text, row.n_chars) == (
            identified[doc_id].text.removesuffix(f"\n{BOILERPLATE_TEXT}"),
            len(row.text),
        )

    deduplicated, mixed = (collect_by_key(df, "doc_id") for df in stage_dfs[2:])
    assert deduplicated == {
        doc_id: stripped[doc_id].asDict() for doc_id in [*range(120), 203, 204]
    }
    assert 40 < len(mixed) < 80 and all(
        row == deduplicated[doc_id] for doc_id, row in mixed.items()
    )
    assert sum(row["source"] == "large" for row in mixed.values()) < 0.4 * len(mixed)
    assert {row.doc_id for row in packed_df.collect()} == mixed.keys()

    paths_before_rerun = set((tmp_path / "out").rglob("*"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).count()
        == packed_df.count()
    )
    assert set((tmp_path / "out").rglob("*")) == paths_before_rerun


def test_handles_empty_corpus(spark, table, tmp_path):
    table(DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
