"""What each stage of the corpus pipeline takes away and hands on."""

import random

import pytest

import corpus_pipeline
from starkit.llm.tables import stored

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ri ver sto ne win dow gar den let ter sil mor ning tra vel peo ple sim er ta lo mi".split()


def prose(k, n=150):
    """Made-up prose: words of random syllables."""
    rng = random.Random(k)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3]))) for _ in range(n)) + "."


PASSAGE, QUESTION = prose(1000, 60), prose(2000, 30)
NOISE, COPY, NEAR_COPY, CONTAMINATED, SHARING = 100, 101, 102, 103, (104, 105)
TEXTS = {k: prose(k) for k in range(60)} | {
    NOISE: " ".join("%%%$$$ ###" for _ in range(60)), COPY: prose(3), NEAR_COPY: prose(4) + " indeed",
    CONTAMINATED: f"{prose(70)} {QUESTION}", SHARING[0]: f"{prose(71)} {PASSAGE}", SHARING[1]: f"{PASSAGE} {prose(72)}"}


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The doc_ids, columns and rows after each stage."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web", len(t)) for i, t in TEXTS.items()]
    spark.createDataFrame(rows + rows[:1], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", QUESTION)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline_test")
        found[name] = docs.columns, docs.collect()
    return found


def ids(stage):
    return sorted(r["doc_id"] for r in stage[1])


def test_each_stage_takes_away_its_own_documents(stages):
    left = set(TEXTS) - {NOISE}
    assert ids(stages["quality rules"]) == sorted([*left, 0])
    left -= {COPY, NEAR_COPY}
    assert ids(stages["near duplicates"]) == sorted(left)
    left -= {CONTAMINATED}
    assert ids(stages["benchmark decontamination"]) == sorted(left)
    # A single language needs no mixing.
    assert ids(stages["language mix"]) == sorted(left)
    assert ids(stages["sharding"]) == sorted(left)


def test_documents_pass_unchanged(stages):
    *filters, last = stages.values()
    for columns, rows in filters:
        assert columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert all(r["text"] == TEXTS[r["doc_id"]] for r in rows)
    assert {"shard", "slot"} <= set(last[0])


def test_documents_that_share_a_passage_meet_in_one_shard(stages):
    shard = {r["doc_id"]: r["shard"] for r in stages["sharding"][1]}
    assert len({shard[i] for i in SHARING}) == 1
