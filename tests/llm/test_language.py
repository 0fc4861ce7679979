"""Tests for language identification accuracy on unseen texts and ambiguity detection."""

import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from earnscope.llm.language import (
    LanguageModel,
    codewords,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import generate_text, table

# Synthetic languages, each with its own set of syllables.
SYLLABLES = {
    "aa": "ka lo mi tu ren an",
    "bb": "sch ung ei ber an ü",
    "cc": "ño ar que os ci an",
    "dd": "то на ли ско an ы",
}
SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    languages = list(SYLLABLES)
    rows = [
        (i, generate_text(40, i, SYLLABLES[languages[i % 4]]), languages[i % 4])
        for i in range(200)
    ]
    rows_with_nulls = [
        (None, generate_text(9, 1, SYLLABLES["aa"]), "aa"),
        (300, None, "ee"),
        (301, "kalo", None),
    ]
    return fit_language_model(
        table(spark, rows + rows_with_nulls + rows[:3], SCHEMA), rows_per_language=30
    )


@pytest.mark.parametrize("count", [4, 6, 7, 40])
def test_codewords_meet_minimum_hamming_distance(count):
    codebook = codewords(count)
    distances = (codebook[:, None] != codebook).sum(axis=2)[~np.eye(count, dtype=bool)]
    assert distances.min() >= codebook.shape[1] / 4


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codebook = codewords(4)
    unweighted_model = LanguageModel(
        tuple("abcd"), codebook, np.empty(0), np.ones(codebook.shape)
    )
    for bit in range(codebook.shape[1]):
        assert (
            unweighted_model.decode(
                np.where(np.arange(7) == bit, -3, 3) * codebook[2]
            ).lang_pred
            == "c"
        )
    tied_logits = 3.0 * (codebook[0] + codebook[1])
    assert (
        unweighted_model.decode(tied_logits).ambiguous
        and unweighted_model.decode(tied_logits).lang_pred == "a"
    )
    weights = np.ones(codebook.shape)
    weights[1, codebook[0] != codebook[1]] = 0.1
    assert (
        LanguageModel(tuple("abcd"), codebook, np.empty(0), weights)
        .decode(tied_logits)
        .lang_pred
        == "b"
    )


def reference_prediction(model, text):
    normalized = "".join(
        f" {word}" for word in re.findall(r"[^\W\d_]+", text.casefold())
    ).encode()
    ngrams = [
        (normalized + b"   ")[i : i + n]
        for i in range(len(normalized))
        for n in (1, 2, 3, 4)
    ]
    bucket_counts = Counter(
        int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 15 for ngram in ngrams
    )
    logits = sum(
        math.sqrt(n / len(ngrams)) * model.classifiers[bucket]
        for bucket, n in bucket_counts.items()
    )
    likelihoods = {
        language: math.prod((1 + np.exp(-bits * logits)) ** -weights)
        for language, bits, weights in zip(
            model.languages, model.codewords, model.loss_weights
        )
    }
    second_best, best = np.sort(list(likelihoods.values()))[-2:] / sum(
        likelihoods.values()
    )
    return max(likelihoods, key=likelihoods.get), *(
        pytest.approx(x, abs=1e-4) for x in (best, best - second_best)
    )


def test_predictions_match_ngram_reference(spark, model):
    syllables = " ".join(SYLLABLES.values())
    rows = [
        (i, f"{generate_text(1 + i % 9, i, syllables).title()}, 12!") for i in range(40)
    ]
    result_df = identify_languages(table(spark, rows), model).orderBy("doc_id")
    expected = [reference_prediction(model, text) for _, text in rows]
    assert result_df.select("lang_pred", "score", "margin").collect() == expected


def test_holdout_errors_reduce_bit_weights_and_change_predictions(spark):
    # The first two languages differ in one syllable only.
    syllables = {**SYLLABLES, "bb": SYLLABLES["aa"].replace("mi", "me")}
    rows = [
        (i, generate_text(40, i, syllables[lang]), lang)
        for i, lang in enumerate([*syllables] * 100)
    ]
    fitted_model = fit_language_model(table(spark, rows, SCHEMA))
    weights = fitted_model.loss_weights[0]
    differing_bits = fitted_model.codewords[0] != fitted_model.codewords[1]
    assert weights[differing_bits].max() < 0.95 * weights[~differing_bits].min()
    unweighted_model = replace(
        fitted_model, loss_weights=np.ones(fitted_model.codewords.shape)
    )
    texts = [
        generate_text(1, i, " ".join(syllables.values())).encode() for i in range(2_000)
    ]
    assert any(
        fitted_model.guess(text).lang_pred != unweighted_model.guess(text).lang_pred
        for text in texts
    )


def test_unseen_scripts_and_most_mixed_texts_are_ambiguous(model):
    assert model.guess("这是为测试编写的一句话".encode()).ambiguous
    samples = {
        lang: generate_text(300, lang, SYLLABLES[lang]).encode()[:600]
        for lang in SYLLABLES
    }
    paired_texts = {
        (a, b): samples[a] + b" " + samples[b] for a in samples for b in samples
    }
    is_ambiguous = {
        pair: model.guess(text).ambiguous for pair, text in paired_texts.items()
    }
    assert sum(is_ambiguous.values()) >= 8 and not any(
        is_ambiguous[lang, lang] for lang in samples
    )


def test_classifies_unseen_texts_regardless_of_existing_label(spark, model):
    rows = [
        (i, generate_text(12, i, SYLLABLES[lang]).upper(), lang)
        for lang in SYLLABLES
        for i in (901, 902)
    ]
    mostly_cc_text = (
        generate_text(300, 1, SYLLABLES["aa"])
        + " "
        + generate_text(60_000, 2, SYLLABLES["cc"])
    )
    docs_df = table(
        spark, [*rows, (None, mostly_cc_text, "cc")], SCHEMA.replace("lang", "truth")
    )
    actual = identify_languages(
        docs_df.selectExpr("*", "'zz' lang", "'x' score"), model
    ).collect()
    assert model.languages == tuple(SYLLABLES) and len(actual) == 9
    assert all(row.lang_pred == row.truth and 0.9 < row.score <= 1 for row in actual)
    assert all(row.guess == "extra" and not row.ambiguous for row in actual)


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    unambiguous_text = generate_text(30, 1, SYLLABLES["bb"])
    docs_df = table(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 + 3 🙂"),
            (4, unambiguous_text),
            (4, unambiguous_text),
        ],
    )
    result_df = identify_languages(docs_df, model).filter("doc_id < 4")
    assert (
        result_df.select("lang_pred", "score", "ambiguous").collect()
        == [("und", 0, True)] * 3
    )
    identified_df = drop_unidentified(docs_df, model)
    assert identified_df.columns == docs_df.columns and [
        row.doc_id for row in identified_df.collect()
    ] == [4, 4]


@pytest.mark.parametrize(
    ("label", "expected"), [("aa", ("aa", 1.0)), (None, ("und", 0.0))]
)
def test_fits_model_with_one_or_zero_languages(spark, label, expected):
    docs_df = table(spark, [(1, "kalo mitu", label)], SCHEMA)
    result_df = identify_languages(docs_df, fit_language_model(docs_df))
    assert result_df.select("lang_pred", "score").collect() == [expected]


def test_null_ids_and_duplicates_do_not_change_model(spark):
    rows = [
        (i, generate_text(40, i, SYLLABLES[lang]), lang)
        for i, lang in enumerate(["aa", "bb"] * 60)
    ]
    duplicated_rows = [(None, *row[1:]) for row in rows + rows[:20] * 100]
    training_dfs = (table(spark, data, SCHEMA) for data in (rows, duplicated_rows))
    base_model, duplicates_model = (
        fit_language_model(df, rows_per_language=20) for df in training_dfs
    )
    assert base_model.classifiers.any() and np.array_equal(
        base_model.classifiers, duplicates_model.classifiers
    )
