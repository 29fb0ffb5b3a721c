"""The prefix tree of conversations against plain Python. All turns are made up for the tests."""

import collections
import hashlib
import random

import pytest

from chainlake.llm import prefixes

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain(conversations):
    """Every node by the sequences of turns themselves."""
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    found = []
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        inner = {x[:-1] for x in members if x}
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        found.append(
            (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(x) == len(node) + 1 for x in below), sum(x not in inner for x in below), saved, hashlib.sha256(ends.encode()).hexdigest())
        )
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def conversations():
    """Common beginnings, exact copies, one long conversation with a copy that goes on, and some without turns."""
    rng = random.Random(3)
    turns = [(rng.choice(["user", "assistant", ""]), " ".join(["word"] * rng.randint(0, 4)) + str(i)) for i in range(5)] + [("", "")]
    found = {c: [rng.choice(turns[: 2 + d]) for d in range(rng.choice([0, 1, 2, 4, 5]))] for c in range(-3, 120)}
    found[500] = [rng.choice(turns) for _ in range(90)]
    found[501] = found[500] + turns[:2]
    found |= {c: turns[:3] for c in range(600, 640)}
    return found


@pytest.fixture(scope="module")
def frame(spark, conversations):
    rows = [(c, i, role or None, text or None, 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, 2) for c in conversations] + [(None, 0, "user", "nobody's", 3)]
    random.Random(4).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, position int, role string, text string, depth int")


@pytest.mark.parametrize("shard", [(4096, 50_000), (3, 50_000), (4096, 7)])
def test_equals_plain_python_however_it_is_sharded(frame, conversations, shard):
    found = prefixes.prefix_tree(frame, *shard).select(*COLUMNS).collect()
    assert sorted(map(tuple, found), key=str) == plain(conversations)


def test_no_conversations_have_no_tree(frame):
    assert prefixes.prefix_tree(frame.limit(0)).count() == 0


def test_digests_of_nodes_span_batches():
    import pyarrow as pa

    rows = [(1, 1, 5), (1, 1, 7), (1, 2, 3), (2, 2, 1), (2, 2, 2), (2, 2, 30)]
    digest = lambda *ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    for size in (1, 2, 4, 6):
        batches = [pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows[i : i + size])], names=["a", "b", "c"]) for i in range(0, 6, size)]
        found = [tuple(r.values()) for b in prefixes._end_digests(iter(batches)) for r in b.to_pylist()]
        assert found == [(1, 1, digest(5, 7)), (1, 2, digest(3)), (2, 2, digest(1, 2, 30))]
