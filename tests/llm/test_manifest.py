"""The Merkle manifest against trees built node by node."""

from __future__ import annotations

from hashlib import sha256

import pytest

from marketstar.llm import manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def grow(nodes):
    """All levels of one tree, leaves first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 8])) for i in range(0, len(below), 8)])
    return levels


def siblings(levels, at):
    """Per level, what stands left and right of the node above leaf ``at``."""
    for nodes in levels[:-1]:
        run = at // 8 * 8
        yield "".join(nodes[run:at]), "".join(nodes[at + 1 : run + 8])
        at //= 8


@pytest.mark.parametrize("leaves", [1, 2, 7, 8, 9, 64, 65, 100, 4095, 4096])
@pytest.mark.parametrize("full", [True, False])
def test_closed_form_positions_find_every_node(leaves, full):
    nodes = [digest(str(i)) for i in range(leaves)]
    sizes = manifest.level_sizes(leaves, full)
    log = manifest.completion_log(nodes, full)
    assert len(log) == sum(sizes)
    below = nodes
    for level in range(len(sizes)):
        assert [log[p] for p in manifest.positions(level, sizes)] == below
        below = [digest("".join(below[i : i + 8])) for i in range(0, len(below), 8)]


def test_proofs_equal_a_tree_built_in_memory(spark):
    # Group "en" spans three subtrees, so its tree has a second tier.
    sizes = {None: 3, "": 1, "de": 70, "en": 2 * manifest.SUBTREE + 9}
    rows = [(tree, i, digest(f"{tree}{i}"), digest("altered") if i % 3 == 0 else digest(f"{tree}{i}")) for tree, n in sizes.items() for i in range(n)]
    got = {(r.tree, r.id): r for r in manifest.prove_rows(spark.createDataFrame(rows, "tree string, id long, digest string, claimed string")).collect()}
    trees = {tree: grow([digest(f"{tree}{i}") for i in range(n)]) for tree, n in sizes.items()}
    top = grow([trees[t][-1][0] for t in sizes])
    assert len(got) == len(rows)
    for tree, i, leaf, claimed in rows:
        path = [*siblings(trees[tree], i), *siblings(top, list(sizes).index(tree))]
        node = claimed
        for left, right in path:
            node = digest(left + node + right)
        r = got[tree, i]
        assert (r.leaf, r.subroot, r.root) == (leaf, trees[tree][-1][0], top[-1][0])
        assert r.proof_sha256 == digest("".join(left + right for left, right in path))
        assert r.folded_root == node and r.verified == (claimed == leaf)


def test_odd_rows(spark):
    schema = "tree string, id long, digest string, claimed string, at long, log string"
    rows = [("a", None, digest("1"), digest("1"), 5, "x"), ("a", 2, digest("2"), digest("2"), 5, "x"), ("a", 2, digest("2"), digest("2"), 5, "x")]
    got = manifest.prove_rows(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 3 and {r.root for r in got} == {digest(digest("1") + digest("2") * 2)} and all(r.verified for r in got)
    alone = manifest.prove_rows(spark.createDataFrame(rows[:1], schema)).first()
    assert (alone.root, alone.proof_sha256, alone.verified) == (digest("1"), digest(""), True)
    assert manifest.prove_rows(spark.createDataFrame([], schema)).collect() == []


def test_row_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(7, None, "é", "-")], "a long, b string, c string, d string")
    assert row.select(manifest.row_digest(*[row[c] for c in "abcd"])).first()[0] == digest("1:7-2:é1:-")
