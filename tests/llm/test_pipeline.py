import pytest

import corpus_pipeline
from tests.llm.corpora import (
    replace_random_words,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from wardline.llm.scratch import keep

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BANNER = "Subscribe to our newsletter for more."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a synthetic corpus: IDs 0-199 are clean, 200-229 are toxic, and the rest are edge cases or duplicates."""
    texts = {
        n: f"{random_text(80, n, 'abcdefgh' if n % 4 else 'stuvwxyz')}\n{BANNER}"
        for n in range(200)
    }
    texts |= {
        n: f"{random_text(30, n, 'abcdefgh')} plonk plonk" for n in range(200, 230)
    }
    first_line = texts[1].split("\n")[0]
    texts |= {
        300: texts[0],
        301: replace_random_words(first_line, 1, 0).replace(" ", "\n", 40),
        302: None,
        303: "",
    }
    texts |= {
        304: random_text(30_000, "long", "abcdefgh"),
        None: random_text(20, "no id"),
    }
    texts |= {305: f"{first_line}\n{random_text(15, 'stub', 'abcdefgh')}"}
    languages = {n: "aa" if n % 4 else "zz" for n in texts if n is not None}
    rows = [
        (n, text, languages.get(n), None, len(text or "")) for n, text in texts.items()
    ]
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    with_conflicting_columns(
        spark.createDataFrame([*rows, rows[5]], SCHEMA), "score"
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, 1, int(n >= 200)) for n in range(230)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return corpus_dir


def test_each_stage_consumes_previous_stage_output(spark, corpus, monkeypatch):
    stage_outputs = {}

    def keep_and_record(df, stage):
        df = keep(df, stage)
        stage_outputs[stage] = df.collect()
        assert (
            stage == "packing" or df.dtypes == spark.createDataFrame([], SCHEMA).dtypes
        )
        return df

    monkeypatch.setattr(corpus_pipeline, "keep", keep_and_record)
    assert corpus_pipeline.run(spark, corpus).count() == len(stage_outputs["packing"])
    doc_ids = {
        stage: {row.doc_id for row in rows} for stage, rows in stage_outputs.items()
    }

    assert doc_ids["toxicity"] == {*range(200), *range(300, 306), None}
    assert doc_ids["line_dedup"] == doc_ids["toxicity"] - {300, 305}
    assert [
        row.doc_id for row in stage_outputs["line_dedup"] if BANNER in (row.text or "")
    ] == [0]
    assert all(
        row.n_chars == len(row.text or "") for row in stage_outputs["line_dedup"]
    )
    assert doc_ids["minhash_near_dedup"] == doc_ids["line_dedup"] - {301}
    assert len(stage_outputs["minhash_near_dedup"]) == len(
        doc_ids["minhash_near_dedup"]
    )
    assert doc_ids["mixing"] < doc_ids["minhash_near_dedup"] and len(
        stage_outputs["mixing"]
    ) == len(doc_ids["mixing"])
    assert len(doc_ids["mixing"] & set(range(0, 200, 4))) > 45
    assert doc_ids["packing"] == doc_ids["mixing"]


def test_empty_corpus_produces_no_sequences(spark, corpus, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
