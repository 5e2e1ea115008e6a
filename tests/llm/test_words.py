import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.llm import words

PATTERNS = {
    "space": (words.BY_SPACE, r"[^\x20\x09-\x0D]+"),
    "letters and digits": (words.BY_LETTERS_AND_DIGITS, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"),
}
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAbZ09 \t\n.,-é日", max_size=30)), max_size=6)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_words_equal_those_of_the_regular_expression(texts):
    for kinds, pattern in PATTERNS.values():
        found = words.split_words(words.string_column(pa.array(texts, pa.string())), kinds, fold_case=True)
        expected = [re.findall(pattern, _lower(t or "")) for t in texts]
        assert np.diff(found.offsets).tolist() == [len(e) for e in expected]
        flat = [w for e in expected for w in e]
        by_hash = dict(zip(found.hashes.tolist(), flat))
        assert [by_hash[h] for h in found.hashes.tolist()] == flat
        assert len(by_hash) == len(set(flat))


def test_word_runs_stay_inside_one_text():
    found = words.split_words(words.string_column(pa.array(["a b c", "", "b c", None, "c"])), words.BY_SPACE, True)
    runs, first = words.word_runs(found, 2)
    assert first.tolist() == [0, 1, 3]
    assert runs[1] == runs[2] != runs[0]


def test_pieces_cover_all_rows_and_keep_a_long_text_whole():
    column = words.string_column(pa.array(["ab", "x" * 50, None, "cd", "e"]))
    assert list(words.pieces(column, 10)) == [(0, 1), (1, 2), (2, 5)]
    assert list(words.pieces(column.slice(3), 10)) == [(0, 2)]
