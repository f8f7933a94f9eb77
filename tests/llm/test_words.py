import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, get_shingles, split_words
from tripstrata.llm.tokens import CachingEncoder, resolve_tokenizer_path
from tripstrata.llm.words import WordSpans, shingle_sets, text_slices

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé́\0' 1.\t\n\x0b\x1c\xa0Σ", max_size=40), max_size=8
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_hashes_match_iff_words_are_equal(texts):
    hashes = WordSpans(pa.array(texts, pa.string()), fold_case=True).hashes()
    words = [word for text in texts for word in split_words(text)]
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


def test_long_word_hashes_depend_on_chunk_order():
    chunks = ["aaaaaaaa", "bbbbbbbb", "cccccccc"]
    words = [
        first + second + third
        for first in chunks
        for second in chunks
        for third in chunks
    ]
    assert len(set(WordSpans(pa.array(words)).hashes().values)) == len(words)


@given(TEXTS_STRATEGY, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_intersection_sizes_match_reference(texts, width):
    hashed = [set(row) for row in shingle_sets(pa.array(texts, pa.string()), width)]
    reference = [get_shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, reference)
    )
    assert actual == expected


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["aaa", None, "", "b" * 50, "cc", "dd", "ee"])
    assert list(text_slices(texts, 4)) == [slice(0, 4), slice(4, 6), slice(6, 7)]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_regardless_of_cache_state(vocabulary):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    encoder = CachingEncoder(tokenizer, cached_ids=300)

    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            row.tolist() for row in encoder.encode(pa.array(texts, pa.string()))
        ] == expected

    assert_matches_tokenizer(EDGE_CASE_TEXTS)
    settings(deadline=None)(given(TEXTS_STRATEGY)(assert_matches_tokenizer))()
