import re
import unicodedata

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from newsloom.functions import text
from newsloom.operators.cleaning import (
    TextCleaner,
    drop_stop_words,
    find_patterns,
    normalize_spellings,
    with_deduplicated_lines,
    with_masked_text,
)
from newsloom.operators.segmentation import Segmenter
from tests.support import make_frame, collect_as_dict, collect_rows

TEXT_SCHEMA = "id int, text string"
EDGE_CASE_CHARS = (
    "abZ5_%\\éİΣß\u0323\u0302\u200b３📈   " + text.PUNCTUATION + text.WHITE_SPACE
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=30), min_size=60, max_size=60))
def test_text_functions_match_python(spark, texts):
    result_df = make_frame(spark, TEXT_SCHEMA, list(enumerate(texts))).select(
        "id",
        text.trim("text").alias("trimmed"),
        text.split_lines("text").alias("lines"),
        text.words("text").alias("words"),
        text.strip_punctuation(text.normalize_lowercase("text")).alias("normal"),
        text.split_sentences("text").alias("sentences"),
    )
    punctuation = re.escape(text.PUNCTUATION)
    for raw, (_, trimmed, lines, words, normalized, sentences) in zip(
        texts, collect_rows(result_df)
    ):
        assert trimmed == raw.strip()
        assert lines == [line.strip() for line in raw.splitlines() if line.strip()]
        assert words == raw.split()
        lowercased = unicodedata.normalize("NFC", raw).lower()
        assert normalized == " ".join(
            re.sub(f"[{punctuation}]", " ", lowercased).split()
        )
        sentence_tokens = [
            re.findall(rf"[{punctuation}]|[^\s{punctuation}]+", s)
            for s in re.split(r"(?<=[.!?…])\s", raw)
        ]
        assert [sentence.split() for sentence in sentences] == [
            tokens for tokens in sentence_tokens if tokens
        ]
        assert all(sentence == sentence.strip() for sentence in sentences)


def test_text_cleaner_end_to_end(frame):
    cases = [
        ("Rain", "A\n B \n\nB\nC", "rain a b c"),
        ("Rain", "A\nA", "rain a a"),
        ("Rain", "A\nCall us: 1\nB", "rain a"),
        ("Rain", "A\ncall us: 1", "rain a call us 1"),
        ("Rain", "Call us: 1\nB", ""),
        ("Rain", "Rain", "rain rain"),
        (None, "A", "a"),
        ("", "", ""),
        (None, None, ""),
        ("Up 3,5%", "x-y a_b (c/d)…", "up 3 5% x y a_b c d"),
        ("VIỆT", "a b\x1fc", "việt a b c"),
        ("Hà", "Nội và Hà\nNội", "hà nội và hà_nội"),
    ]
    rows = [
        (article_id, title, body, "stale")
        for article_id, (title, body, _) in enumerate(cases)
    ]
    articles_df = frame(
        "article_id int, title string, text string, processed_text string", rows
    )
    cleaned_df = TextCleaner(
        ["Call us:"], Segmenter(frame("lexicon", [("hà nội",)]))
    ).apply(articles_df)
    assert cleaned_df.columns == articles_df.columns
    assert collect_rows(cleaned_df) == [
        (article_id, *case) for article_id, case in enumerate(cases)
    ]


def test_tone_mark_normalization_enables_lexicon_match(frame):
    articles_df = frame(
        "article_id int, title string, text string", [(1, "Hòa bình", None)]
    )
    segmenter = Segmenter(frame("lexicon", [("hoà bình",)]))
    default_cleaner, normalizing_cleaner = (
        TextCleaner([], segmenter, spellings) for spellings in (None, {"òa": "oà"})
    )
    assert default_cleaner.apply(articles_df).first().processed_text == "hòa bình"
    assert normalizing_cleaner.apply(articles_df).first().processed_text == "hoà_bình"


def test_markers_are_literal_and_match_inside_trimmed_lines(frame):
    texts_df = frame(
        TEXT_SCHEMA,
        [(1, "a\nopen (24/7) now\nb"), (2, "24/7\nxzy\nend \nnext"), (3, "x.'${y}\\")],
    )
    result_df = with_deduplicated_lines(
        texts_df, "text", ["(24/7)", "x.y", "end ", "'${y}\\"]
    )
    assert collect_rows(result_df, "id", "kept_lines", "was_cut") == [
        (1, ["a"], True),
        (2, ["24/7", "xzy", "end", "next"], False),
        (3, [], True),
    ]


def test_normalize_spellings_replaces_longest_match_in_one_pass(frame):
    texts_df = frame(TEXT_SCHEMA, [(1, "abab a.b"), (2, None), (3, "é")])
    normalized_df = normalize_spellings(
        texts_df, "text", {"a": "b", "ab": "$1\\", "b": "a", ".": "", "é": "ab"}
    )
    assert collect_rows(normalized_df, "id", "mapped_text", "n_replaced") == [
        (1, "$1\\$1\\ ba", 5),
        (2, "", 0),
        (3, "ab", 1),
    ]
    assert (
        collect_as_dict(normalize_spellings(texts_df, "text", {}), "id", "mapped_text")[
            3
        ]
        == "é"
    )


def test_drop_stop_words_matches_whole_tokens_only(frame):
    cleaned_df = frame("processed_text string", [("và a_và và a a",), ("",), ("và",)])
    assert collect_rows(
        drop_stop_words(cleaned_df, ["và"]), "content_text", "n_kept", "n_removed"
    ) == [
        ("", 0, 0),
        ("", 0, 1),
        ("a_và a a", 3, 2),
    ]


def test_finds_and_masks_patterns(frame):
    # The email address and URL are synthetic.
    texts_df = frame(
        TEXT_SCHEMA,
        [
            (
                1,
                "See https://x.example/@7, a@b.example. @x y@ @@z 1.234,5. ３５ http:// ",
            ),
            (2, None),
        ],
    )
    assert collect_rows(
        find_patterns(texts_df, ["id"]), "kind", "match_pos", "match_text"
    ) == [
        ("email", 0, "https://x.example/@7,"),
        ("email", 1, "a@b.example."),
        ("email", 2, "@@z"),
        ("number", 0, "7"),
        ("number", 1, "1.234,5"),
        ("number", 2, "３５"),
        ("url", 0, "https://x.example/@7,"),
    ]
    assert collect_rows(with_masked_text(texts_df).drop("text")) == [
        (1, "See <URL> <EMAIL> @x y@ <EMAIL> <NUM>. <NUM> http:// ", 1, 2, 2),
        (2, "", 0, 0, 0),
    ]


def test_very_long_texts_are_not_truncated(frame):
    long_text = (
        "x" * 300_000 + "@ " + "a.b" * 100_000 + " " * 300_000 + "1." * 100_000 + " end"
    )
    articles_df = frame(
        "article_id int, title string, text string", [(1, "", long_text)]
    )
    assert with_masked_text(articles_df).first().masked_text.endswith(" <NUM>. end")
    assert TextCleaner().apply(articles_df).first().processed_text.endswith("1 1 end")


@pytest.mark.parametrize(
    ("unit", "limit", "expected"),
    [
        ("words", 2, "📈a, Bb"),
        ("words", None, "📈a, Bb c dd"),
        ("chars", 3, " 📈a"),
        ("chars", None, " 📈a,\nBb c dd"),
        ("terms", 1, "Bb"),
        ("terms", None, "Bb dd"),
    ],
)
def test_truncate(frame, unit, limit, expected):
    texts_df = frame(TEXT_SCHEMA, [(1, " 📈a,\nBb c dd"), (2, None)])
    assert collect_rows(texts_df.select(text.truncate("text", limit, unit))) == [
        ("",),
        (expected,),
    ]
