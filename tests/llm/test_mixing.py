from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeline.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from spokeline.llm.mixing import MixSettings, plan_mix
from spokeline.llm.queries import cycling_weights
from tests.llm.support import documents, with_conflicting_columns
from tests.support import collect_sorted_rows

ALLOCATION_INPUTS = st.lists(
    st.tuples(st.integers(0, 12), st.integers(0, 30)), max_size=6
)


@settings(deadline=None, database=None)
@given(ALLOCATION_INPUTS, st.integers(0, 100))
def test_sainte_lague_allocates_seats_to_highest_quotients(parties, n_seats):
    quotients = sorted(
        (-Fraction(votes, 2 * seat + 1), party)
        for party, (votes, cap) in enumerate(parties)
        for seat in range(cap if votes else 0)
    )
    expected_seats = Counter(party for _, party in quotients[:n_seats])
    votes = [votes for votes, _ in parties]
    caps = [cap for _, cap in parties]
    assert allocate_sainte_lague(votes, caps, n_seats) == [
        expected_seats[party] for party in range(len(parties))
    ]


def test_capped_shares_redistribute_excess_until_within_caps():
    weights = [Fraction(weight) for weight in (5, 2, 1, 0)]
    assert allocate_capped_shares(Fraction(80), weights, [8, 30, 100, 9]) == [
        8,
        30,
        42,
        0,
    ]
    assert allocate_capped_shares(Fraction(500), weights, [8, 30, 100, 9]) == [
        8,
        30,
        100,
        0,
    ]


def corpus():
    """Build document rows in which every word is unique, so its sample count can be tracked."""
    sources = ["b"] * 30 + ["a"] * 3 + ["B"] * 12 + [None] * 9 + [""] * 6
    rows = [
        (n, " \n" + " ".join(f"w{n}.{i}" for i in range(10 + 7 * n)), None, source)
        for n, source in enumerate(sources)
    ]
    long_text = "\t".join(f"long{i}" for i in range(9000))
    return [
        *rows,
        (None, long_text, None, "b"),
        (70, None, None, "b"),
        (71, " ", None, "empty"),
    ]


def test_mix_meets_source_targets_with_whole_blocks_per_shard(spark, many_tasks):
    docs = with_conflicting_columns(
        documents(spark, corpus()), "size", "segment", "shard"
    )
    mix = plan_mix(
        docs, cycling_weights, MixSettings(max_block_tokens=4, shard_tokens=3000)
    )
    usage = mix.usage().collect()
    samples = mix.documents().collect()

    source_sizes = Counter()
    sampled_tokens = Counter()
    for row in usage:
        assert (
            row.size == len((row.text or "").split()) and 0 <= row.taken <= 3 * row.size
        )
        assert row.taken == sum(
            sample.n_tokens for sample in samples if sample.doc_id == row.doc_id
        )
        source_sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    assert len(usage) == len(corpus()) and {row.segment for row in usage} == {"clash"}
    # Sources "" and "empty" are capped at 3x their size; the others split the remaining budget.
    weights = {"B": 2, "a": 1, "b": 5, None: 1}
    remaining_budget = source_sizes.total() - 3 * source_sizes[""]
    targets = {
        "": 3 * source_sizes[""],
        **{name: remaining_budget * w / 9 for name, w in weights.items()},
    }
    for row in usage:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets.get(row.source, 0))
        assert abs(sampled_tokens[row.source] - row.target) <= mix.block_tokens

    tokens_by_shard_source = Counter()
    word_counts = Counter()
    for sample in samples:
        assert len(sample.text.split()) == sample.n_tokens
        tokens_by_shard_source[sample.shard, sample.source] += sample.n_tokens
        word_counts.update(sample.text.split())
    assert tokens_by_shard_source == {
        (q.shard, q.source): 4 * q.n_blocks for q in mix.quotas.collect()
    }
    assert (
        sum(
            tokens
            for (shard, _), tokens in tokens_by_shard_source.items()
            if shard == 1
        )
        == 3000
    )
    for source in targets:
        words = " ".join(
            row.text or "" for row in usage if row.source == source
        ).split()
        epochs = [word_counts[word] for word in words]
        assert max(epochs) - min(epochs) <= 1


def test_mix_is_deterministic_per_seed_and_caps_small_source_epochs(spark, set_conf):
    rows = [*corpus(), corpus()[0], corpus()[0]]

    def collect_usage(rows, seed):
        mix = plan_mix(
            documents(spark, rows), {"a": 1, "b": 1}, MixSettings(budget=0.4, seed=seed)
        )
        return collect_sorted_rows(
            mix.usage().select("source", "doc_id", "size", "taken")
        )

    baseline = collect_usage(rows, 1)
    set_conf("spark.sql.shuffle.partitions", "1")
    assert collect_usage(rows[::-1], 1) == baseline != collect_usage(rows, 2)
    small_source = [(size, used) for source, _, size, used in baseline if source == "a"]
    assert sum(used for _, used in small_source) == pytest.approx(
        3 * sum(s for s, _ in small_source), rel=0.01
    )
    assert not any(used for source, *_, used in baseline if source not in ("a", "b"))
