import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import by_id, make_corpus, random_words, read_sample_column
from tests.support import get_data_dir, rows
from touchline.llm import queries
from touchline.llm.languages import fit_languages, identify_languages
from touchline.llm.lattice import Lattice, PieceTrie
from touchline.llm.tokenization import PieceTokenizer, get_tokenizer_path

LONG_PIECES = [b" a", b"ab", b"ba", b"aba", b" abab", b"bbbb"]
PIECES = sorted({*LONG_PIECES, *(bytes([byte]) for byte in range(256))})
WORDS = [
    b"abab",
    b"a",
    b"bbbbba",
    b"abababab",
    "é".encode(),
    b"bbb",
    b"abab" + b"x" * 41 + b"babbbbaba",
    b"y" * 60,
]


def enumerate_segmentations(data):
    if not data:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if data.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(data[len(piece) :])
    ]


def test_lattice_sums_over_all_segmentations():
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T.copy()
    models = np.arange(len(WORDS)) % 2
    word_counts = np.arange(len(WORDS)) + 1
    likelihoods = []
    expected_counts = np.zeros(probabilities.shape)
    for word, model, count in zip(WORDS, models, word_counts):
        paths = enumerate_segmentations(b" " + word)
        path_probs = np.array([probabilities[path].prod(axis=0) for path in paths])
        likelihoods.append(path_probs.sum(axis=0))
        for path, path_prob in zip(paths, path_probs):
            np.add.at(
                expected_counts[:, model],
                path,
                count * path_prob[model] / likelihoods[-1][model],
            )

    lattice = Lattice(PieceTrie(LONG_PIECES), pa.array(WORDS))
    actual_counts = np.zeros(probabilities.shape)
    lattice.add_expected_uses(actual_counts, probabilities, models, word_counts)
    np.testing.assert_allclose(
        lattice.log_likelihoods(probabilities), np.log(likelihoods)
    )
    np.testing.assert_allclose(actual_counts, expected_counts)


def test_predicts_language_of_held_out_documents(spark):
    predictions = by_id(queries.language_report(spark, get_data_dir("sf0.01")))
    labels = read_sample_column("documents", "lang", "sf0.01")
    is_correct = [
        row["lang_pred"] == lang
        for row, lang in zip(predictions, labels, strict=True)
        if row["held_out"]
    ]
    assert len(is_correct) > 150
    assert np.mean(is_correct) >= 0.97
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_scores_full_text_and_returns_und_for_text_without_letters():
    def make_text(script, num_words):
        return " ".join(
            random_words(
                num_words,
                num_words,
                {"latin": "ka lo mi", "cyrillic": "ка ло ми"}[script],
            )
        )

    train_df = make_corpus(
        [make_text("latin", 300), make_text("cyrillic", 300), None, "unlabelled"],
        lang=["la", "cy", "cy", None],
    )
    model = fit_languages(train_df, get_tokenizer_path(queries.PIECE_TOKENIZER))
    texts = [
        make_text("latin", 9),
        f"{make_text('latin', 2000)} {make_text('cyrillic', 9000)}",
        "ка" * 50_000,
        None,
        "",
        "12 — 😀",
    ]
    actual = rows(identify_languages(make_corpus(texts, lang=["xx"] * 6), model))
    assert [row[1] for row in actual] == ["la", "cy", "cy", "und", "und", "und"]
    assert [row[2] for row in actual] == pytest.approx([1, 1, 1, 0, 0, 0])


def test_ties_break_alphabetically_and_empty_training_set_returns_und():
    tokenizer_path = get_tokenizer_path(queries.PIECE_TOKENIZER)
    train_df = make_corpus(["", ""], lang=["b", "a"])
    assert rows(
        identify_languages(
            make_corpus(["kalo"]), fit_languages(train_df, tokenizer_path)
        )
    ) == [(0, "a", 0.5)]
    assert rows(
        identify_languages(
            make_corpus(["kalo"]), fit_languages(train_df.limit(0), tokenizer_path)
        )
    ) == [(0, "und", 0)]


def reference_forward(text, log_probs):
    total = 0
    for word in re.findall(rb"[a-z\x80-\xff]+", text.encode().lower()):
        word, forward = b" " + word, [0]
        for end in range(1, len(word) + 1):
            starts = (
                start
                for start in range(max(end - 64, 0), end)
                if word[start:end] in log_probs
            )
            forward.append(
                np.logaddexp.reduce(
                    [forward[start] + log_probs[word[start:end]] for start in starts]
                )
            )
        total += forward[-1]
    return total


def test_report_matches_reference_forward_algorithm_including_long_unspaced_text(
    spark, output
):
    scripts = ["ка ло ми не", "ka lo mi ne", "日 本 語 の"]
    tokenizer_path = get_tokenizer_path(queries.PIECE_TOKENIZER)
    texts = [
        sep.join(random_words(size, size, script))
        for size in (1, 2, 15, 400)
        for sep in ("", " ")
        for script in scripts
    ]
    # The training data for the two labels differs by only one word, so no score is close to 0 or 1.
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(130)]
    train_examples = iter(
        [*((text, lang) for text in texts for lang in "ab"), ("ka", "a")]
    )
    test_texts = iter(texts * 2)
    texts, labels = zip(
        *[
            (
                (next(test_texts), "c")
                if is_held_out
                else next(train_examples, ("lo", None))
            )
            for is_held_out in held_out
        ]
    )
    docs = make_corpus(texts, lang=labels, held=held_out)
    docs.write.parquet(f"{output}/documents.parquet")

    model = (
        fit_languages(docs.filter("NOT held"), tokenizer_path)
        .languages.toArrow()
        .sort_by("lang")
    )
    pieces = sorted(
        {
            *filter(None, PieceTokenizer(tokenizer_path).spellings),
            *(bytes([byte]) for byte in range(256)),
        }
    )
    probabilities = np.array(model["probabilities"].to_pylist()).T
    log_probs = dict(zip(pieces, np.log(probabilities), strict=True))
    log_joint = np.array(
        [reference_forward(text, log_probs) for text in texts]
    ) + np.log(model["prior"])
    actual = by_id(queries.language_report(spark, output))
    assert [row["held_out"] for row in actual] == held_out
    assert [row["lang_pred"] for row in actual] == [
        "ab"[best] for best in log_joint.argmax(axis=1)
    ]
    assert [row["score"] for row in actual] == pytest.approx(
        np.exp(log_joint.max(axis=1) - np.logaddexp(*log_joint.T))
    )
    longest_word = max((text for text in texts if " " not in text), key=len)
    (log_likelihood,) = Lattice(
        PieceTrie(pieces), pa.array([longest_word])
    ).log_likelihoods(probabilities)
    assert log_likelihood == pytest.approx(reference_forward(longest_word, log_probs))


def test_fits_and_scores_hundreds_of_languages_in_batches():
    texts = [chr(0x4E00 + min(i, 510)) * 9 for i in range(513)]
    train_df = make_corpus(texts, lang=[f"{i:03d}" for i in range(513)])
    model = fit_languages(
        train_df, get_tokenizer_path(queries.PIECE_TOKENIZER), iterations=1
    )
    actual = rows(
        identify_languages(make_corpus([texts[0], texts[300], texts[512], "42"]), model)
    )
    assert [row[1] for row in actual] == ["000", "300", "510", "und"]
    assert [row[2] for row in actual] == pytest.approx([1, 1, 1 / 3, 0])
