import numpy as np

from keyforge.llm import perplexity, toxicity
from keyforge.llm.decontaminate import decontaminate, find_passages

# Made-up texts: "grumbl" stands for abuse.
NOTES = [f"a calm note about the garden and its {w} path number {i}" for i in range(40) for w in ("old", "new")]
CLEAN = [" ".join(NOTES[i : i + 6]) for i in range(len(NOTES))]
TOXIC = [" ".join([*NOTES[i : i + 3], "you grumblhead stop grumbling", *NOTES[i + 3 : i + 6]]) for i in range(len(NOTES))]


def test_gradient_equals_small_differences():
    rng = np.random.default_rng(3)
    net = {k: v.astype(float) for k, v in toxicity.new_network(rng).items()}
    inputs = np.vstack([np.zeros(4), rng.normal(size=(6, 4))])
    windows, labels = np.array([[1, 2, 3, 4], [5, 6, 0, 0]]), np.array([1, 0])

    def loss():
        logits = toxicity.forward(net, inputs, windows)[0]
        return np.mean(np.log1p(np.exp(logits)) - labels * logits)

    for name, found in toxicity.gradient(net, inputs, windows, labels).items():
        flat = net[name].reshape(-1)
        for at in (0, len(flat) - 1):
            before = flat[at]
            flat[at] = before + 1e-2
            up = loss()
            flat[at] = before - 1e-2
            down = loss()
            flat[at] = before
            assert abs((up - down) / 2e-2 - found.reshape(-1)[at]) < 1e-3, name


def test_toxic_passages_are_found_anywhere_in_a_text(spark):
    labelled = [(t, 0) for t in CLEAN] + [(t, 1) for t in TOXIC] + [(None, 1), ("", 0), ("no label", None)]
    model = toxicity.fit_toxicity(spark.createDataFrame(labelled, "text string, toxic int"))
    long = " ".join(NOTES * 5)
    rows = [(1, long, "old"), (2, f"{long} you grumblhead grumbling {long}", "old"), (3, None, "old"), (4, "", "old"), (4, "", "old")]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()
    scores = {r.doc_id: r.score for r in scored}
    assert len(scored) == 5 and all(0 <= s <= 1 for s in scores.values())
    assert scores[1] < 0.5 <= scores[2] and scores[3] == scores[4]


def test_benchmark_passages_are_found_and_removed(spark):
    item = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([("b", item), ("a", "Short item"), ("c", None), (None, "nameless thing")], "item_id string, text string")
    rows = [
        (1, f"Before, {item.upper()}! after", "old"),
        (2, "a short, ITEM here", "old"),
        (3, "one two three four five six seven eight nine", "old"),
        (4, None, "old"),
        (5, "the nameless thing", "old"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hits string")
    found = {r.doc_id: (r.n_words, [tuple(h) for h in r["hits"]], r["items"]) for r in find_passages(docs, benchmark).collect()}
    assert found == {
        1: (13, [(1, 11)], ["b"]),
        2: (4, [(1, 2)], ["a"]),
        3: (9, [], []),
        4: (0, [], []),
        5: (3, [(1, 2)], []),
    }
    plain = docs.drop("hits")
    assert sorted(r.doc_id for r in decontaminate(plain, benchmark).collect()) == [3, 4]
    cut = {r.doc_id: r.text for r in decontaminate(plain, benchmark, remove="spans").collect()}
    assert cut[1] == "Before, ! after" and cut[2] == "a  here" and cut[4] is None


def test_the_language_model_keeps_every_ngram_apart(spark):
    rng = np.random.default_rng(7)
    texts = ["".join(map(chr, rng.integers(33, 127, 20_000))) for _ in range(20)]  # random characters
    counts = perplexity.count_ngrams(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = perplexity.estimate(perplexity.stored(counts, "ngram-counts")).where("kind = 4").toPandas()
    model = perplexity.fit_ngrams(spark.createDataFrame([(t,) for t in texts], "text string"))
    seen, values = model._find(4, rows["gram"].to_numpy())
    assert seen.all() and np.allclose(values, rows["value"], atol=1e-4)
    assert not model._find(4, np.arange(1 << 20) + (200 << 24))[0].any()  # no text has the byte 200
