"""The stages from raw documents to packed sequences, on odd rows; every text is made up for the test."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from petstar.llm import quality, toxicity

SCHEMA = "doc_id long, text string, score string, _words string, n_words string"


@pytest.fixture(scope="module")
def rows():
    rng, words = random.Random(9), [f"word{i}" for i in range(12)]
    prose = [" ".join(rng.choices(words, k=120)) for _ in range(40)]
    found = [(i, t) for i, t in enumerate(prose)]
    found += [(100 + i, " ".join([*prose[i].split()[:-1], "changed"])) for i in range(5)]  # near copies
    found += [(200 + i, prose[30 + i] + " you nitwit, oaf and scoundrel") for i in range(9)]
    found += [found[0]] * 3 + [(None, prose[1])] * 2 + [(None, None), (300, None), (301, ""), (302, "too short")]
    return [(i, t, "mine", None, "x") for i, t in found]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 30)] + [(200 + i, 1, 1) for i in range(6)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    passage = " ".join(rows[7][1].split()[20:60])
    spark.createDataFrame([(1, passage), (None, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_keeps_what_it_should(spark, rows, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    all_ids = Counter(r[0] for r in rows)
    toxic = Counter({200 + i: 1 for i in range(9)})
    want = {
        "toxicity": all_ids - toxic,
        "quality rules": all_ids - Counter({300: 1, 301: 1, 302: 1, None: 1}),
        # One row of each doc_id and each text without one stays, and the near copies go.
        "n-gram Jaccard join": Counter({i: 1 for i in all_ids if i is not None and not 100 <= i < 105}) + Counter({None: 2}) - toxic,
        "benchmark decontamination": all_ids - Counter({7: 1}),
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, folder)
        assert got.columns == docs.columns
        found = got.collect()
        assert Counter(r.doc_id for r in found) == want[name], name
        assert {r.score for r in found} == {"mine"} and {r.n_words for r in found} == {"x"}
        assert stage(spark, docs.limit(0), folder).collect() == []
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == set(all_ids)
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), folder).collect() == []


def test_all_stages_in_turn(spark, folder):
    placed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in placed} - {None} == {*range(40)} - {7}


def test_repeated_rows_change_no_score(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    once, twice = (toxicity.train(d.where("doc_id is not null"), labels) for d in (docs.distinct(), docs.union(docs)))
    assert (once.words == twice.words).all() and abs(once.weights - twice.weights).max() < 1e-6


def test_long_texts_repeat_no_words_by_chance(spark):
    docs = spark.range(1).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 3000000), i -> hex(i))) AS text",)
    assert quality.count_text(docs).select("n_words", "n_repeat_words").first() == (3_000_000, 0)
    again = docs.selectExpr("doc_id", "concat(text, ' ', substr(text, 1, 11)) AS text")  # 1 2 3 4 5 6
    assert quality.count_text(again).first().n_repeat_words == 12


def test_each_text_is_handed_on_once_and_columns_stay(spark):
    docs = spark.createDataFrame([("en", "some words", 1), (None, None, None)], "lang string, Text string, doc_id long")
    apart = corpus_pipeline._apart(docs)
    assert apart.schema["_document"].dataType.names == ["lang", "doc_id"]
    assert corpus_pipeline._together(apart, docs).schema == docs.schema
    assert sorted(map(str, corpus_pipeline._together(apart, docs).collect())) == sorted(map(str, docs.collect()))
