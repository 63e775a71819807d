"""Test that scores from the sharded trie model match a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mentionmesh.llm import queries
from mentionmesh.llm.arrays import pack_columns, unpack_columns
from mentionmesh.llm.elias_fano import ABSENT, EliasFano, NgramTrie
from mentionmesh.llm.language_model import (
    SmoothingParams,
    TrigramModel,
    quantize,
    train_trigram_model,
)
from tests.llm.corpora import documents, lower, generate_text, stored, words
from tests.support import assert_rows, rows

END_TOKEN = ""


class ReferenceModel:
    def __init__(
        self,
        texts,
        quantize_fn=lambda p: 10 ** -((int(quantize(np.array(p))) / 64) ** 2),
    ):
        self.stored_as = quantize_fn
        trigrams = [trigram for text in texts for trigram in self.steps(text)]
        self.one = Counter(trigram[2] for trigram in trigrams)
        self.two = Counter(trigram[1:] for trigram in trigrams)
        self.three = Counter(trigram for trigram in trigrams if trigram[1] != END_TOKEN)
        self.successors = Counter(trigram[:2] for trigram in self.three)
        self.total = len(trigrams)

    @staticmethod
    def steps(text):
        tokens = [END_TOKEN, END_TOKEN, *words(lower(text)), END_TOKEN]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def base(self, word):
        return (self.one[word] + 0.1) / (self.total + 0.1 * (len(self.one) + 1))

    def probability(self, a, b, c, smoothing=SmoothingParams()):
        weight = smoothing.weight(self.one[b])
        discount = smoothing.discount
        lower_order_prob = (1 - weight) * self.base(c)
        if self.two[b, c]:
            lower_order_prob = self.stored_as(
                lower_order_prob + weight * self.two[b, c] / self.one[b]
            )
        if not self.successors[a, b]:
            return lower_order_prob
        discounted_prob = (
            self.stored_as((self.three[a, b, c] - discount) / self.two[a, b])
            if self.three[a, b, c]
            else 0
        )
        return min(
            discounted_prob
            + self.stored_as(discount * self.successors[a, b] / self.two[a, b])
            * lower_order_prob,
            1,
        )

    def scores(self, text):
        trigrams = self.steps(text)
        unigram_log_prob = sum(math.log10(self.base(word)) for *_, word in trigrams)
        in_vocab_count = sum(word in self.one for *_, word in trigrams)
        return (
            len(trigrams),
            in_vocab_count,
            unigram_log_prob,
            sum(math.log10(self.probability(*trigram)) for trigram in trigrams),
        )


def test_job_matches_reference_model(spark, corpus_dir):
    docs = stored(corpus_dir, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id
        for doc_id, _ in docs
        if doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    model = ReferenceModel(text for doc_id, text in docs if doc_id not in held_out_ids)
    doc_scores = [(doc_id, model.scores(text)) for doc_id, text in docs]
    expected = [
        (doc_id, doc_id in held_out_ids, *scores[:2], model.total, *scores[2:])
        for doc_id, scores in doc_scores
    ]
    assert_rows(queries.language_model_scores(spark, corpus_dir), expected)


def test_reloaded_sharded_model_scores_new_texts_with_low_quantization_error(
    spark, tmp_path
):
    train_texts = [generate_text(i % 7, 80) for i in range(20)]
    texts = [
        train_texts[0],
        " ".join(reversed(words(train_texts[0]))),
        generate_text("new", 80),
        None,
    ]
    train_trigram_model(
        documents(spark, train_texts), folder=str(tmp_path), tokens_per_shard=40
    ).save()
    model = TrigramModel.load(spark, str(tmp_path))
    actual = [row[2:] for row in rows(model.score(documents(spark, texts)))]
    assert len(list(tmp_path.glob("*.trie"))) > 30
    assert actual == [
        pytest.approx(ReferenceModel(train_texts).scores(text)) for text in texts
    ]
    assert actual == [
        pytest.approx(ReferenceModel(train_texts, float).scores(text), rel=0.02)
        for text in texts
    ]
    assert actual[0][3] > actual[0][2] > actual[1][3]


def test_conditional_probabilities_sum_to_one():
    model = ReferenceModel(["a b c a b d", "b c c", ""], float)
    for context in [
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, "a"),
        ("a", "b"),
        ("d", "a"),
        ("a", "unknown"),
    ]:
        assert sum(
            model.probability(*context, word) for word in [*model.one, "unknown"]
        ) == pytest.approx(1)


NON_NEGATIVE_INT_LISTS = st.lists(
    st.integers(0, 40) | st.integers(0, 2**61), min_size=1
)


@settings(deadline=None)
@given(NON_NEGATIVE_INT_LISTS, NON_NEGATIVE_INT_LISTS)
def test_elias_fano_round_trip_and_successor_lookup(values, targets):
    values, targets = np.sort(values), np.array(targets + values)
    sequence = EliasFano(iter(EliasFano.encode(values)))
    assert (sequence[np.arange(len(sequence))] == values).all()
    assert (sequence.successor(targets) == np.searchsorted(values, targets)).all()
    assert (unpack_columns(pack_columns([values, values % 3]))[0] == values).all()


def test_trie_is_compact_and_returns_absent_for_missing_ngrams():
    rng = np.random.default_rng(0)
    trigrams = sorted(set(map(tuple, rng.integers(0, 60, (20_000, 3)) * [1, 2, 3])))
    bigrams = sorted({trigram[:2] for trigram in trigrams})
    codes = {
        key: i % 255 for level in (bigrams, trigrams) for i, key in enumerate(level)
    }
    columns = [
        [np.array([codes[key] for key in level], np.uint8)]
        for level in (bigrams, trigrams)
    ]
    encoded_trie = NgramTrie.encode(np.array(trigrams).T, [[], *columns])
    lookup_keys = trigrams + list(map(tuple, rng.integers(0, 200, (20_000, 3))))
    actual = NgramTrie(encoded_trie).lookup(np.array(lookup_keys).T)
    assert list(zip(*actual)) == [
        (codes.get(key[:2], ABSENT), codes.get(key, ABSENT)) for key in lookup_keys
    ]
    assert len(encoded_trie) < 2.5 * len(trigrams)
