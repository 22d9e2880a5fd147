from itertools import product

from larderline.llm.hashing import hash_byte_windows
from larderline.llm.shingles import build_shingle_set


def test_short_texts_with_repeated_words_have_distinct_shingles():
    texts = [
        b" ".join(words)
        for n in range(1, 6)
        for words in product([b"a", b"b"], repeat=n)
    ]
    assert len({build_shingle_set(text, 5).item() for text in texts}) == len(texts)


def test_window_hash_is_independent_of_offset():
    for width in (1, 7, 8, 9, 32):
        data = bytes(range(40))
        expected = [
            hash_byte_windows(data[offset : offset + width], width).item()
            for offset in range(41 - width)
        ]
        assert hash_byte_windows(data, width).tolist() == expected
        assert len(set(expected)) == len(expected)
