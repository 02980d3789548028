"""Test record linkage of people with multiple IDs. All names, emails, addresses and accounts are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from math import log2
from random import Random

import pytest

from crewledger.audits.controls import approver_conflicts_of_interest
from crewledger.models import linkage
from crewledger.operators.overlap import join_overlap_values
from tests.support import with_sequential_ids, rows_of


def make_identity_tables(people):
    """Build source tables from people keyed by ID, each with a ``name`` and optional matching attributes."""

    def make_rows(id_col, value_col, attribute, **extra_fields):
        return [
            {id_col: key, value_col: person.get(attribute), **extra_fields}
            for key, person in people.items()
        ]

    def make_worker(key, person):
        first_name, _, last_name = person["name"].partition(" ")
        return {
            "freelancer_id": key,
            "internal_profile_id": key,
            "first_name": first_name,
            "last_name": last_name,
        }

    return {
        "hr_workers": [make_worker(key, person) for key, person in people.items()],
        "applicants": make_rows("internal_profile_id", "personal_email", "mailbox"),
        "bank_details": make_rows("bank_information_id", "iban", "bank_account"),
        "addresses": make_rows("address_id", "street_line", "address", zip_code="007"),
        "internal_records": [
            {"internal_record_id": key, "freelancer_id": key} for key in people
        ],
        "record_links": [
            {"internal_record_id": key, "bank_information_id": key, "address_id": key}
            for key in people
        ],
    }


def test_links_duplicates_but_not_namesakes_relatives_or_agency_clients(spark, source):
    people = {
        1: {"name": "Žofie Novak", "mailbox": "zofie@example.com"},
        2: {
            "name": "NOVAK Zofie",
            "mailbox": " Zofie@example.com",
            "address": "1 Long Street",
        },
        3: {"name": "Zofie Nowak", "address": "1, long street"},
        4: {"name": "Zofie Novak", "mailbox": "namesake@example.com"},
        5: {"name": "Ada Before", "mailbox": "ada@example.com", "bank_account": "XA01"},
        6: {
            "name": "Ada Married",
            "mailbox": "ada@example.com",
            "bank_account": "xa 01",
        },
        7: {
            "name": "Bo Parent",
            "bank_account": "XA02",
            "address": "2 Short Street",
            "mailbox": "",
        },
        8: {
            "name": "Kim Parent",
            "bank_account": "XA02",
            "address": "2 Short Street",
            "mailbox": "",
        },
        **{
            client_id: {"name": "Common Name", "bank_account": "XA99"}
            for client_id in range(100, 140)
        },
    }
    result_df = linkage.duplicate_person_linkage(
        spark, source(**make_identity_tables(people))
    )
    assert rows_of(
        result_df, "freelancer_id", "person_id", "registrations", "evidence"
    ) == [
        (1, 1, 3, "name,mailbox"),
        (2, 1, 3, "name,mailbox,address"),
        (3, 1, 3, "name,address"),
        (5, 5, 2, "mailbox,bank_account"),
        (6, 5, 2, "mailbox,bank_account"),
    ]


def test_clusters_match_brute_force_pairwise_scoring(at_scale, source):
    rng = Random(0)
    attribute_weights = linkage.DETAIL_WEIGHTS
    people = {
        key: {
            "name": "a z" + "".join(rng.choices("bcdef", k=rng.randint(2, 3))),
            **{
                attr: rng.choice([None, "common", f"v{rng.randrange(12)}"])
                for attr in attribute_weights
            },
        }
        for key in range(150)
    }
    value_counts = Counter(
        item for person in people.values() for item in person.items()
    )

    def get_deletion_variants(name):
        return {name[:i] + name[i + 1 :] for i in range(len(name) + 1)}

    def is_match(left, right):
        shared_attributes = [
            attr
            for attr in attribute_weights
            if left[attr] and left[attr] == right[attr]
        ]
        fuzzy_name_weight = (
            linkage.TRAIT_WEIGHTS["similar_name"]
            if get_deletion_variants(left["name"])
            & get_deletion_variants(right["name"])
            else None
        )
        trait_weights = {
            "name": (
                linkage.TRAIT_WEIGHTS["name"]
                if left["name"] == right["name"]
                else fuzzy_name_weight
            )
        }
        trait_weights["mailbox"] = (
            linkage.TRAIT_WEIGHTS["mailbox"] if "mailbox" in shared_attributes else None
        )
        return any(
            attribute_weights[attr] - log2(value_counts[attr, left[attr]] - 1) + weight
            >= linkage.DEFAULT_THRESHOLD
            for attr in shared_attributes
            for trait, weight in trait_weights.items()
            if weight and trait != attr
        )

    clusters = {key: {key} for key in people}
    for left_id, right_id in combinations(people, 2):
        if is_match(people[left_id], people[right_id]):
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    expected = [
        (key, min(cluster), len(cluster))
        for key, cluster in clusters.items()
        if len(cluster) > 1
    ]

    result_df = linkage.duplicate_person_linkage(
        at_scale, source(**make_identity_tables(people))
    )
    assert 10 < len(expected) < len(people)
    assert rows_of(result_df, "freelancer_id", "person_id", "registrations") == expected


@pytest.mark.parametrize(("ann", "bystander"), [(1, 2), (3, 2)])
def test_shared_record_matches_are_independent_of_id_order(
    spark, source, ann, bystander
):
    def make_worker(freelancer_id, profile_id, first_name, approver=None):
        ids = {
            "freelancer_id": freelancer_id,
            "internal_profile_id": profile_id,
            "approver_id": approver,
        }
        return ids | {"first_name": first_name, "last_name": "Lee"}

    emails = [(10, "a@example.com"), (10, "z@example.com"), (20, "z@example.com")]
    source_dir = source(
        hr_workers=[
            make_worker(ann, 10, "Ann", approver=9),
            make_worker(bystander, 10, "Robin"),
            make_worker(9, 20, "Ann"),
        ],
        applicants=[
            {"internal_profile_id": profile_id, "personal_email": email}
            for profile_id, email in emails
        ],
    )
    assert rows_of(
        linkage.duplicate_person_linkage(spark, source_dir), "freelancer_id"
    ) == [(ann,), (9,)]
    assert rows_of(approver_conflicts_of_interest(spark, source_dir)) == [
        (ann, 9, "mailbox", 0)
    ]


def test_uses_all_names_and_emails_from_all_source_systems(spark, source):
    def make_person(name, **extra_fields):
        return dict(zip(("first_name", "last_name"), name.split())) | extra_fields

    long_name = "Very " + "long" * 25_000
    source_dir = source(
        hr_workers=[
            make_person("Ann Lee", freelancer_id=1, email="ann@example.com"),
            make_person("Ann Wood", freelancer_id=1),
            make_person("Other Name", freelancer_id=3, internal_profile_id=3),
            make_person(long_name + "g", freelancer_id=4, email="long@example.com"),
        ],
        worker_profiles=with_sequential_ids(
            "system_key",
            make_person("Ann Lee", freelancer_id=2, primary_email="Ann@example.com"),
            make_person(
                "Later Name", freelancer_id=2, primary_email="later@example.com"
            ),
        ),
        applicants=[
            make_person(
                long_name, internal_profile_id=3, personal_email="long@example.com"
            )
        ],
    )
    result_df = linkage.duplicate_person_linkage(spark, source_dir)
    assert rows_of(result_df, "freelancer_id", "person_id", "score") == [
        (1, 1, 15),
        (2, 1, 15),
        (3, 3, 13),
        (4, 3, 13),
    ]


def test_record_with_many_people_and_emails_avoids_join_explosion(at_scale):
    """Each of 2,000 groups has one member on the large record and another sharing at most one value with it."""
    groups_df = at_scale.range(2000)
    members_df = groups_df.selectExpr(
        "id AS team", "explode(array('large', string(id))) AS holder"
    )
    values_df = groups_df.selectExpr(
        "'large' AS holder", "'mailbox' AS kind", "2 * id AS value"
    ).union(groups_df.selectExpr("string(id)", "'mailbox'", "id"))
    result_df = join_overlap_values(members_df, values_df, "team")
    assert result_df.count() <= 3 * 2000
    shared_values_df = result_df.groupBy("team", "value").count().where("count = 2")
    assert rows_of(shared_values_df, "team", "value") == [
        (i, i) for i in range(0, 2000, 2)
    ]
