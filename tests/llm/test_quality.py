"""Test perplexity against a reference implementation and quality filtering on synthetic junk."""

import math
import random
import uuid
from collections import Counter, defaultdict
from itertools import batched, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, replace_random_words, prose
from tests.support import collect_multiset, read_data_files, values
from tierhouse import runtime
from tierhouse.llm import jobs
from tierhouse.llm.filters.quality import classify_quality
from tierhouse.llm.perplexity.kneser_ney import estimate_discounts, train_ngram_model
from tierhouse.llm.perplexity.parcels import ShardMessage
from tierhouse.llm.perplexity.scoring import compute_perplexities, text_key
from tierhouse.llm.perplexity.vocabulary import ECHO, END, SHAPES, START
from tierhouse.runtime import create_local_dataframe, settings

TRUSTED_TEXTS = [
    prose(seed, 150, language) for language in ("aa", "bb") for seed in range(60)
]


class ReferenceKneserNeyModel:
    """Recursive, dictionary-based implementation of interpolated modified Kneser-Ney."""

    def __init__(self, vocabulary, texts):
        self.vocabulary = vocabulary
        self.shapes = {END: SHAPES.start}
        counts = Counter(
            ngram for text in texts for ngram in self.grams(text) if ngram[-1] != ECHO
        )
        self.followers, self.cuts = defaultdict(dict), {}
        for order in (3, 2, 1):
            count_freqs = Counter(counts.values())
            self.cuts[order] = [
                0,
                *estimate_discounts(*(count_freqs[count] for count in (1, 2, 3, 4))),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.words_by_shape = Counter(
            self.shapes[token] for token in self.followers[()]
        )
        self.size = len(self.followers[()])

    def grams(self, text):
        ids, shapes, _ = (
            part.tolist() for part in self.vocabulary.token_ids(pa.array([text]))
        )
        self.shapes.update(zip(ids, shapes, strict=True))
        ids = [START, START, *ids, END]
        return [tuple(ids[i : i + 3]) for i in range(len(ids) - 2)]

    def floor(self, token):
        """Return the base probability. A shape ID represents one unseen word of that shape."""
        shape_count = self.words_by_shape[self.shapes.get(token, token)]
        return (shape_count + 1) / (self.size + len(SHAPES)) / (self.size + 1)

    def probability(self, ngram):
        counts = self.followers[ngram[:-1]]
        discounts = self.cuts[len(ngram)]
        backoff_prob = (
            self.probability(ngram[1:]) if ngram[1:] else self.floor(ngram[0])
        )
        if not counts:
            return backoff_prob
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        return math.exp(
            -np.mean([math.log(self.probability(ngram)) for ngram in self.grams(text)])
        )


@pytest.fixture(scope="module")
def model(spark):
    return train_ngram_model(
        create_local_dataframe(
            spark, [(text,) for text in TRUSTED_TEXTS], "text string"
        )
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(100, 1, 50, 1)
        == [0.5, 1.0, 1.5]
    )


@pytest.mark.parametrize(("shard_rows", "tasks"), [(1_000_000, "60"), (700, "8")])
def test_sharded_join_perplexities_match_reference(
    spark, frame, model, shard_rows, tasks
):
    reference = ReferenceKneserNeyModel(model.vocabulary, TRUSTED_TEXTS)
    unseen = {
        shape: reference.size + 1 - reference.words_by_shape[shape] for shape in SHAPES
    }
    tokens = dict.fromkeys(reference.followers[()], 1) | unseen
    for context in [
        (START, START),
        reference.grams(TRUSTED_TEXTS[0])[5][:2],
        (ECHO, ECHO),
    ]:
        probs = (
            n * reference.probability((*context, token)) for token, n in tokens.items()
        )
        assert sum(probs) == pytest.approx(1)

    texts = [
        TRUSTED_TEXTS[0],
        prose(999),
        prose(1, 50, "dd"),
        "",
        "Ka",
        "ka ka ka ka ka\n!!! 42",
    ]
    docs = frame([(text,) for text in texts * 3], "text string")
    with settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        keyed_df = docs.distinct().withColumn("text_key", text_key())
        actual = keyed_df.join(
            compute_perplexities(docs, model, shard_rows), "text_key"
        ).collect()
    assert {row.text: (row.n_tokens + 1, row.perplexity) for row in actual} == {
        text: (
            len(reference.grams(text)),
            pytest.approx(reference.perplexity(text), rel=1e-5),
        )
        for text in texts
    }


def test_multi_pass_smoothing_produces_same_model(frame, model):
    trusted_df = frame([(text,) for text in TRUSTED_TEXTS], "text string")
    assert collect_multiset(
        train_ngram_model(trusted_df, pass_rows=7_000).weights
    ) == collect_multiset(model.weights)


def test_stored_model_is_under_twice_the_training_text_size(
    frame, tmp_path, monkeypatch
):
    texts = [prose(seed, 300) for seed in range(600)]
    monkeypatch.setattr(
        runtime, "scratch_folder", lambda *_: str(tmp_path / uuid.uuid4().hex)
    )
    train_ngram_model(frame([(text,) for text in texts], "text string"))
    assert (
        0 < sum(map(len, read_data_files(tmp_path).values())) < 2 * sum(map(len, texts))
    )


def test_sharded_model_matches_reference_for_rare_and_common_words(frame):
    # Synthetic words, mostly singletons, interleaved with one very frequent bigram.
    rng = random.Random(0)
    words = [
        "".join(rng.choices("aeKlo7é", k=rng.randint(2, 12))) for _ in range(3_000)
    ]
    texts = [
        " ".join(f"{word} of the" for word in chunk)
        for chunk in batched(words[:1_500], 30)
    ]
    texts += [" ".join(chunk) for chunk in batched(words[1_500:], 30)]
    trusted_df = frame([(text,) for text in texts[::2]], "text string")
    model = train_ngram_model(trusted_df, shard_tokens=150)
    reference = ReferenceKneserNeyModel(model.vocabulary, texts[::2])
    docs = frame([(text,) for text in texts], "text string").withColumn(
        "text_key", text_key()
    )
    actual = docs.join(compute_perplexities(docs, model), "text_key").select(
        "text", "perplexity"
    )
    expected = {text: reference.perplexity(text) for text in texts}
    assert dict(actual.collect()) == pytest.approx(expected, rel=1e-5)


def test_shard_message_round_trips_integers():
    columns = [[0, 255, 256, 65_534, 65_535, 65_536, -1, 2**63 - 1, -(2**63)], [], [7]]
    assert [
        column.tolist() for column in ShardMessage.of(0, 0, columns).columns()
    ] == columns


def test_singleton_words_stay_distinct_in_large_vocabulary(frame):
    # Synthetic words of the same shape, too many to fit in 16-bit IDs.
    words = ["".join(letters) for letters in product("aeklo", repeat=7)]
    random.Random(0).shuffle(words)
    unseen, seen = words[:20], words[20:]
    model = train_ngram_model(
        frame([(" ".join(chunk),) for chunk in batched(seen, 20)], "text string")
    )

    texts = [" ".join(chunk) for chunk in (seen[:20], seen[:20][::-1], unseen)]
    docs = frame(
        [(i, text, "aa", "web") for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    results = classify_quality(docs, model).orderBy("doc_id").collect()
    in_order_ppl, reversed_ppl, unseen_ppl = (row.perplexity for row in results)
    assert 100 * in_order_ppl < reversed_ppl < unseen_ppl
    assert unseen_ppl > len(seen) / 2
    assert model.size == len(seen) + 1


def test_rejects_junk_and_keeps_unseen_prose(frame, model):
    rng, words = random.Random(0), prose(500).split()
    junk = [
        "!! ".join(words).upper(),
        " | ".join(words),
        "ka " * 100,
        "ka lo " * 50,
        " ".join("".join(rng.choices("bcdfgjqxz", k=7)) for _ in words),
    ]
    texts = junk + [prose(seed, 5 + seed % 100) for seed in range(1_000, 1_080)]
    docs = frame(
        [(i, text, "aa", "web") for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    assert values(classify_quality(docs, model).where("NOT kept"), "doc_id") == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_threshold_is_per_language_quantile_of_distinct_texts(
    frame, model, as_if_large
):
    prose_args = {"aa": (80, "aa"), "bb": (80, "bb"), None: (30, "bb")}
    rows = [
        (n, prose(n, *prose_args[lang]), lang, "")
        for lang in prose_args
        for n in range(200, 220)
    ]
    docs = frame(rows + rows[:1] * 50, DOCUMENT_SCHEMA)
    results = classify_quality(
        docs, model, quantile=0.25, tolerance=1, floor=0
    ).distinct()
    assert collect_multiset(results.where("kept").select("lang")) == {
        (lang,): 5 for lang in prose_args
    }
    assert len(set(values(results, "threshold"))) == 3


def test_trusted_near_duplicates_do_not_cause_false_rejections(frame):
    rows = [(n, prose(n), "aa", "web") for n in range(170)]
    rows += [(n, prose(n, 120, "bb"), "bb", "web") for n in range(170, 200)]
    rows += [
        (n, replace_random_words(prose(0, 120, "bb"), 1, n), "bb", "web")
        for n in range(200, 300)
    ]
    docs = frame(rows, DOCUMENT_SCHEMA)
    results = classify_quality(docs, train_ngram_model(docs.where("doc_id % 5 = 0")))
    assert collect_multiset(results.select("kept")) == {(True,): 300}


def test_keeps_unseen_prose_when_most_documents_are_trusted(frame, model):
    texts = TRUSTED_TEXTS[:60] + [prose(seed) for seed in range(2_000, 2_020)]
    docs = frame(
        [(i, text, "aa", "web") for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    assert collect_multiset(classify_quality(docs, model).select("kept")) == {
        (True,): 80
    }


def test_edge_case_rows_are_preserved_and_empty_model_rejects_only_empty_texts(
    odd_docs, no_docs
):
    assert collect_multiset(
        classify_quality(odd_docs, train_ngram_model(odd_docs)).select("doc_id")
    ) == collect_multiset(odd_docs.select("doc_id"))
    uniform_model = train_ngram_model(no_docs)
    rejected_df = classify_quality(odd_docs, uniform_model).where("NOT kept")
    assert collect_multiset(rejected_df.select("n_tokens", "perplexity")) == {
        (0, None): 3
    }
    assert classify_quality(no_docs, uniform_model).isEmpty()


def test_job_is_accurate_on_held_out_labels(spark, data_dir, corpus):
    results = jobs.quality_verdicts(spark, data_dir).withColumn(
        "held_out", jobs.held_out()
    )
    rows = results.toPandas().merge(corpus)
    assert len(rows) == len(corpus)
    assert rows.kept[rows.held_out & (rows.quality == 1)].mean() > 0.97
    assert rows.kept[rows.quality == 0].mean() < 0.1
