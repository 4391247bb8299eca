"""Texts of a column in bounded parts."""

import pyarrow as pa

from wearline.llm.words import text_parts


def test_parts_hold_each_text_once_in_order():
    texts = ["a" * 30, None, "", "\u00e9" * 40, "b", *["c" * 9] * 30]
    parts = list(text_parts(pa.array(["before", *texts])[1:], 50))
    assert [t for _, some in parts for t in some] == texts
    assert [part.start for part, _ in parts] == [0, *(part.stop for part, _ in parts[:-1])] and parts[-1][0].stop == len(texts)
    assert all(sum(len((t or "").encode()) for t in some[:-1]) <= 50 for _, some in parts) and len(parts) > 5
    assert not list(text_parts(pa.array([], pa.string())))
