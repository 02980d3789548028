"""Tests for deep, wide and cyclic hierarchies and identity groups, checked against a naive graph traversal."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from crewledger.networks.approvers import approver_chains, approver_team_rollup
from crewledger.networks.identities import linked_identity_groups
from tests.support import with_sequential_ids, rows_of


@pytest.fixture(scope="module")
def approver_of():
    """Build chains of up to 150 nodes ending in a root, unknown approver, self-approval or cycle of 2, 8 or 37 nodes."""
    rng = Random(0)
    ids = iter(rng.sample(range(-500, 500), 1000))
    approvers = {}
    for length, end in [
        (150, None),
        (20, "unknown"),
        (5, -1),
        (9, -2),
        (8, -8),
        (70, -37),
        (1, None),
    ]:
        chain = [next(ids) for _ in range(length)]
        last_approver = chain[end] if isinstance(end, int) else end and 10_000
        approvers |= dict(pairwise([*chain, last_approver]))
    return approvers | {next(ids): rng.choice(list(approvers)) for _ in range(200)}


def get_approver_chain(person, approver_of):
    chain = [person]
    while approver_of[chain[-1]] in approver_of and approver_of[chain[-1]] not in chain:
        chain.append(approver_of[chain[-1]])
    return chain


def make_hr_rows(approver_of):
    return [
        {"freelancer_id": person, "approver_id": approver}
        for person, approver in approver_of.items()
    ]


def test_approver_chains_resolve_at_any_depth(spark, source, approver_of):
    def resolve_chain(person):
        chain = get_approver_chain(person, approver_of)
        next_approver = approver_of[chain[-1]]
        if next_approver not in chain:
            return (
                "top" if next_approver is None else "unknown_approver",
                chain[-1],
                len(chain) - 1,
            )
        cycle_start = chain.index(next_approver)
        return (
            "below_loop" if cycle_start else "in_loop",
            min(chain[cycle_start:]),
            cycle_start,
        )

    chains_df = approver_chains(spark, source(hr_workers=make_hr_rows(approver_of)))
    assert rows_of(chains_df) == [
        (person, *resolve_chain(person)) for person in sorted(approver_of)
    ]


def test_team_rollup_counts_each_descendant_once(spark, source, approver_of):
    submitters = Random(1).choices(list(approver_of), k=700)
    direct_counts = Counter(
        approver for person, approver in approver_of.items() if approver != person
    )
    member_counts = Counter(
        ancestor
        for person in approver_of
        for ancestor in get_approver_chain(person, approver_of)[1:]
    )
    invoice_counts = Counter(
        ancestor
        for person in submitters
        for ancestor in get_approver_chain(person, approver_of)[1:]
    )

    invoices = with_sequential_ids(
        "portal_invoice_id", *[{"freelancer_id": submitter} for submitter in submitters]
    )
    teams_df = approver_team_rollup(
        spark, source(hr_workers=make_hr_rows(approver_of), portal_invoices=invoices)
    )
    assert rows_of(teams_df) == [
        (
            approver,
            direct_counts[approver],
            member_counts[approver],
            invoice_counts[approver],
        )
        for approver in sorted(member_counts)
    ]


def test_long_chains_and_widely_shared_values_each_form_one_group(spark, source):
    people = Random(0).sample(range(-300, 300), 302)
    chain_ids = people[:100]
    hot_key_ids = people[100:300]
    isolated_ids = people[300:]
    syncs = [
        (person, supplier_id)
        for supplier_id, pair in enumerate(pairwise(chain_ids))
        for person in pair
    ]
    syncs += [(person, -1) for person in [*hot_key_ids, None]] + [
        (person, None) for person in isolated_ids
    ]
    log_rows = [
        {
            "log_name": "erp_supplier",
            "freelancer_id": person,
            "erp_supplier_id": supplier_id,
        }
        for person, supplier_id in syncs
    ]

    groups_df = linked_identity_groups(
        spark, source(portal_log=with_sequential_ids("log_id", *log_rows))
    )
    assert rows_of(groups_df) == sorted(
        (person, min(group), len(group))
        for group in (chain_ids, hot_key_ids)
        for person in group
    )


def test_profile_with_many_freelancers_and_emails_is_linked_without_join_explosion(
    spark, source
):
    # The email addresses are synthetic.
    hot_key_ids = range(20_000)
    workers = [
        {"freelancer_id": person, "internal_profile_id": 1} for person in hot_key_ids
    ]
    workers += [{"freelancer_id": -1, "internal_profile_id": 2}]
    workers += [
        {"freelancer_id": person, "internal_profile_id": 3} for person in (-2, -3)
    ]
    applicants = [
        {"internal_profile_id": 1, "personal_email": f"{person}@example.com"}
        for person in hot_key_ids
    ]
    applicants += [{"internal_profile_id": 2, "personal_email": "777@Example.com "}]
    applicants += [{"internal_profile_id": 3, "personal_email": " "}]

    groups_df = linked_identity_groups(
        spark, source(hr_workers=workers, applicants=applicants)
    )
    assert rows_of(groups_df) == [
        (person, -1, len(hot_key_ids) + 1) for person in [-1, *hot_key_ids]
    ]
