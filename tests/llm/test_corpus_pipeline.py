"""The corpus pipeline on stored documents with planted cases, and its stages on unusual rows.

The planted texts, the key among them, are made up for the test.
"""

import os
import random

import pytest
import tiktoken

import corpus_pipeline
from shillscope.llm import byte_bpe, toxicity
from shillscope.llm.queries import rank_file

KEY = "Xk9fQ2vLr7TzPq3WmN8sYb4HcJ6dGe1A"


def prose(seed: int, words: int = 80) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("aeioulmnrst", k=r.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def planted(spark, sf001, tmp_path_factory):
    """A folder with all tables that the pipeline reads; planted documents have ids from 10 million on."""
    folder = tmp_path_factory.mktemp("corpus")
    for name in ("labels", "benchmark"):
        os.symlink(f"{sf001}/{name}.parquet", folder / f"{name}.parquet")
    item = max((r["text"] or "" for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()), key=len)
    texts = [prose(1), prose(1) + " more", f"{prose(2)} {item}", f"{prose(3)} the auth key {KEY} ends", None, "", prose(4)]
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    made = [(10_000_000 + i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)]
    made = spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars long")
    made = made.select([made[f.name].cast(f.dataType) for f in docs.schema])
    docs.unionByName(made).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def test_all_decisions_take_effect(spark, planted):
    got = {r["doc_id"]: r["token_ids"] for r in corpus_pipeline.run(spark, planted).collect()}
    ranks = byte_bpe.codec(rank_file()).ranks
    known = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    text = {i - 10_000_000: known.decode(ids) for i, ids in got.items() if i >= 10_000_000}
    assert text == {0: prose(1), 3: f"{prose(3)} the auth key [secret] ends", 4: "", 5: "", 6: prose(4)}
    labels = [(r["toxic"], r["doc_id"] in got) for r in spark.read.parquet(f"{planted}/labels.parquet").collect()]
    stays = {toxic: sum(kept for t, kept in labels if t == toxic) / sum(t == toxic for t, _ in labels) for toxic in (0, 1)}
    assert stays[1] < stays[0] / 2


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_unusual_rows_and_all_columns(spark, sf001, name, stage):
    rows = [(1, None, None, "a", 1), (2, "", "x", None, None), (3, prose(5), None, None, 3), (4, prose(6, 30_000), "en", "b", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string, secrets string, component_id int")
    kept = stage(spark, docs, sf001)
    assert kept.schema == docs.schema and sorted(map(tuple, kept.collect()), key=lambda r: r[0]) == rows
    assert stage(spark, docs.limit(0), sf001).count() == 0


def test_tokens_that_lose_text_are_an_error(spark, sf001, monkeypatch):
    docs = spark.createDataFrame([(1, "a", "some text")], "doc_id long, source string, text string")
    monkeypatch.setattr(corpus_pipeline, "decode_column", lambda df, ranks: byte_bpe.decode_column(df, ranks).selectExpr("* except (decoded)", "cast('' as binary) as decoded"))
    with pytest.raises(Exception, match="text of document 1"):
        corpus_pipeline.tokenise(spark, docs, sf001).collect()


def test_a_task_of_the_token_stage_needs_one_python_worker(spark, sf001):
    docs = spark.createDataFrame([(1, "a", "some text")], "doc_id long, source string, text string").coalesce(1)
    plan = corpus_pipeline.tokenise(spark, docs, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_without_labels_the_fixed_words_decide(spark):
    rows = [(1, "You are a pathetic idiot, you worthless scum."), (2, prose(7)), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["doc_id"] for r in toxicity.score_toxicity(docs, model).filter("toxicity >= 0.5").collect()] == [1]
