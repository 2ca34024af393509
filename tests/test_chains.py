"""Tests for arbitrary-depth graph traversal: vendor entity resolution and contract renewal chains."""

import random
from datetime import date, timedelta

from tallywatch.operators.firms import resolve_linked_vendors
from tallywatch.operators.periods import renewal_chains
from tallywatch.schemas import VENDOR_LINKS
from tests.helpers import assert_rows, day, make_df, invoice, make_invoices_df


def firms_by_brute_force(edges: list[tuple]) -> list[tuple]:
    components = {
        vendor: {vendor} for edge in edges for vendor in edge if vendor is not None
    }
    for src, dst in edges:
        if None not in (src, dst) and components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return [
        (vendor, min(component), len(component))
        for vendor, component in components.items()
    ]


def test_resolves_vendors_in_long_sorted_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(f"c{n:04}", f"c{n + 1:04}") for n in range(1500)]
    edges += [("hub", f"s{n}") for n in range(500)]
    edges += [(f"r{rng.randrange(900)}", f"r{rng.randrange(900)}") for _ in range(600)]
    edges += [("alone", None), ("self", "self")]
    links = make_df(spark, [(n, *edge) for n, edge in enumerate(edges)], VENDOR_LINKS)
    assert_rows(resolve_linked_vendors(links), firms_by_brute_force(edges))


def test_resolves_long_chain_of_daily_renewals(spark):
    days = [date(2000, 1, 1) + timedelta(days=n) for n in range(4097)]
    chains = renewal_chains(
        make_invoices_df(spark, [invoice("i", None, start=d, end=d) for d in days])
    )
    assert_rows(chains, [("A", d, d, days[0], days[0], n) for n, d in enumerate(days)])


def test_multiple_renewals_link_to_predecessor_with_latest_start(spark):
    periods = [
        ("2020-01-01", "2020-12-31"),
        ("2020-12-01", "2020-12-31"),
        ("2021-01-01", "2021-01-31"),
        ("2021-01-01", "2021-12-31"),
        ("2021-02-02", "2021-02-28"),
    ]
    rows = [invoice("i", None, None, start=start, end=end) for start, end in periods]
    origin_starts = [
        "2020-01-01",
        "2020-12-01",
        "2020-12-01",
        "2020-12-01",
        "2021-02-02",
    ]
    chains = renewal_chains(make_invoices_df(spark, rows))
    assert_rows(
        chains.select("period_end_date", "origin_start", "renewals"),
        zip([day(end) for _, end in periods], map(day, origin_starts), [0, 0, 1, 1, 0]),
    )
