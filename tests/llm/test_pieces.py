"""Parts that need no Spark session. All texts are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lanewatch.llm import range_coder
from lanewatch.llm.main_text import main_text
from lanewatch.llm.near_duplicates import _bits, _may_be_similar, shingle_sets
from lanewatch.llm.near_lines import within_edits


@pytest.mark.parametrize("ids", [[], [5], [0] * 5000, list(range(4097)), np.random.default_rng(1).integers(0, 49408, 9000)])
def test_range_coder_round_trip(ids):
    ids = np.array(ids, np.uint32)
    ranked, blocks = range_coder.encode(ids)
    assert (range_coder.decode(ranked, blocks) == ids).all()
    assert [b[0] for b in blocks] == [min(4096, len(ids) - i) for i in range(0, len(ids), 4096)]


def test_blocks_stand_alone_and_show_damage():
    ids = np.random.default_rng(2).integers(0, 300, 10_000).astype(np.uint32)
    ranked, blocks = range_coder.encode(ids)
    assert (range_coder.decode(ranked, blocks[1:2]) == ids[4096:8192]).all()
    size, check, code = blocks[0]
    with pytest.raises(ValueError):
        range_coder.decode(ranked, [(size, check, code[:100] + b"\x55\xaa" + code[102:])])


def test_edit_distance_equals_the_full_table():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            above, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(3)
    for _ in range(3000):
        a, b = ("".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(2))
        assert within_edits(a, b, 2) == (distance(a, b) <= 2)


def test_bitmaps_never_rule_out_similar_sets():
    rng = np.random.default_rng(4)
    for n in (5, 60, 700):
        x = np.sort(rng.integers(-2**62, 2**62, n))
        y = np.sort(np.concatenate([x[n // 10:], rng.integers(-2**62, 2**62, n // 10)]))
        assert _may_be_similar(_bits(x), _bits(y), n, len(y))
    assert not _may_be_similar(_bits(x), _bits(rng.integers(-2**62, 2**62, 700)), 700, 700)


def test_shingle_sets_of_odd_texts():
    sizes = list(map(len, shingle_sets(pa.array([None, "", " \n", "one", "a b c d", "a b c d e f", "A b c d e a b c d e"]))))
    assert sizes == [0, 0, 0, 1, 1, 2, 5]


def test_main_text_leaves_out_what_is_no_article():
    page = """<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class="ad">Buy now</div>
      <article><h1>A &amp; B</h1><p>First, with <b>bold</b>\n text.<br><p>Second.<aside>See also</aside><script>x("</p>")</script>
      <ul><li>One<li>Two</ul></article><div id=comments><p>Nice, really, very nice</p></div><footer>&copy;</footer>"""
    assert main_text(page) == "A & B\nFirst, with bold text.\nSecond.\nOne\nTwo"
    assert main_text(None) == main_text("") == main_text("<div><!-- only this") == ""
