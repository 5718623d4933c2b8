"""The part of a set that the similarity join lists."""

import random

from barcast.llm.jaccard import listed


def test_similar_sets_share_a_listed_member():
    made = random.Random(5)
    similar = 0
    for _ in range(20_000):
        common = made.randint(1, 30)
        members = made.sample(range(1000), common + made.randint(0, 10))
        cut = made.randint(common, len(members))
        one, other = sorted(members[:cut]), sorted(members[:common] + members[cut:])
        if 100 * common >= 75 * len(members):
            similar += 1
            first = one[: listed(len(one), 75)], other[: listed(len(other), 75)]
            assert set(first[0]) & set(first[1])
    assert similar > 1000
