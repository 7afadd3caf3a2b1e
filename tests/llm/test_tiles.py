"""Tests that tiles are bounded in size and cover each left-right pair in a group exactly once."""

from collections import defaultdict

from tallydesk.llm.tiles import assign_tiles
from tests.llm.corpora import table


def test_skewed_group_splits_into_small_tiles_covering_each_pair_once(spark):
    rows = [
        (n, "hot" if n < 300 else str(n // 3), n % 3 > 0, n % 2 > 0) for n in range(330)
    ]
    rows += [(330, "one-sided", True, False)]
    tiles = defaultdict(list)
    df = table(spark, rows, "id long, group string, left boolean, right boolean")
    for row in assign_tiles(df, "id", 20).collect():
        tiles[row.tile].append(row)
    pairs = [
        (a.id, b.id)
        for tile in tiles.values()
        for a in tile
        for b in tile
        if a.left & b.right
    ]
    assert sorted(pairs) == [
        (a[0], b[0]) for a in rows for b in rows if a[1] == b[1] and a[2] & b[3]
    ]
    assert max(map(len, tiles.values())) < 70
