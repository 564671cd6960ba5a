"""Weighted apportionment of a total among parties, using exact arithmetic."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate the total by weight, redistributing any excess over a party's cap to the others.

    The shares sum to less than the total only if every party with a non-zero weight is at its cap.
    """
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    parties = [party for party, weight in enumerate(weights) if weight]
    for party in sorted(parties, key=lambda party: caps[party] / weights[party]):
        shares[party] = min(
            Fraction(caps[party]), total * weights[party] / remaining_weight
        )
        total -= shares[party]
        remaining_weight -= weights[party]
    return shares


def allocate_sainte_lague(
    votes: Sequence[Fraction], caps: Sequence[int], n_seats: int
) -> list[int]:
    """Allocate seats by highest quotient votes / (2 * seats + 1) among parties below their cap.

    Ties go to the earlier party. Increasing ``n_seats`` never reduces a party's allocation, and
    the running time does not grow with the number of seats.
    """
    seats = [0] * len(votes)
    if not any(votes):
        return seats
    # Rounding adds at most half a seat per party, so the initial allocation never overshoots.
    seats_per_vote = max(n_seats - Fraction(len(votes), 2), 0) / Fraction(sum(votes))
    queue = []

    def enqueue_if_eligible(party: int) -> None:
        if votes[party] and seats[party] < caps[party]:
            heapq.heappush(
                queue, (-Fraction(votes[party], 2 * seats[party] + 1), party)
            )

    for party, cap in enumerate(caps):
        seats[party] = min(
            cap, math.floor(votes[party] * seats_per_vote + Fraction(1, 2))
        )
        enqueue_if_eligible(party)
    remaining_seats = n_seats - sum(seats)
    while queue and remaining_seats:
        _, winner = heapq.heappop(queue)
        seats[winner] += 1
        remaining_seats -= 1
        enqueue_if_eligible(winner)
    return seats
