from tallywatch.operators.spellings import find_id_misspellings
from tallywatch.plans.cleaning import (
    NORMALIZED_INVOICES,
    NORMALIZED_LINE_ITEMS,
    publish_normalized,
)
from tests.helpers import (
    assert_rows,
    invoice,
    make_invoices_df,
    line,
    make_line_items_df,
)


def test_ids_normalize_to_most_frequent_then_shortest_then_greatest_spelling(
    spark, store, small_hot_keys
):
    canonical_ids = {"STRASSE": "straße", "straße": "straße", "AB": "ab", "ab": "ab"}
    canonical_ids |= {
        vendor: vendor for vendor in ("a b", "áb", "\tab", "", " ", "  ", None)
    }
    invoices = [invoice("i1", None, vendor) for vendor in canonical_ids]
    lines = [line(" I1 ", "AB")] * 12 + [line(None, "Ab ")]
    assert_rows(
        publish_normalized(
            store, make_invoices_df(spark, invoices), make_line_items_df(spark, lines)
        ),
        [
            ("invoice", "i1", " I1 ", 11, 12),
            ("vendor", "STRASSE", "straße", 1, 1),
            ("vendor", "AB", "ab", 1, 1),
            ("item", "Ab ", "AB", 1, 12),
        ],
    )
    normalized = store.read(NORMALIZED_INVOICES), store.read(NORMALIZED_LINE_ITEMS)
    assert_rows(
        normalized[0],
        [invoice(" I1 ", None, vendor) for vendor in canonical_ids.values()],
    )
    assert_rows(normalized[1], [line(" I1 ", "AB")] * 12 + [line(None, "AB")])
    assert_rows(find_id_misspellings(*normalized), [])
