"""Column names shared by the jobs."""

from __future__ import annotations

# Identity of an order line as exported (copies share all four values).
LINE_KEYS = ["cust_no", "ord_no", "ord_line_no", "extract_ts"]

# A customer's history order: order day (missing days first), then the order
# and line numbers, the export time, and the article and molecule that a
# dimension join may have repeated the line for. Lines still tied are
# identical copies.
HISTORY_ORDER = ["transaction_dte", "ord_no", "ord_line_no", "extract_ts",
                 "ART_ANR", "mol_text"]

ARTICLE_COLUMNS = ["ART_ANR", "ART_BASENAME", "ART_FULLNAME", "ART_FORM",
                   "CONCT", "ART_MULTIPL"]
MOLECULE_COLUMNS = ["mol_text", "mono_combi"]

# Columns removed by the export pruning step: five complaint-record families
# of 17 slots each, the five status flags and five unused measures.
FAULT_FAMILIES = ["fault_cat", "fault_dte", "fault_descr", "fault_src",
                  "fault_corrt"]
FAULT_SLOTS = 17
STATUS_COLUMNS = ["iqvia_stop", "pipeline_actual", "pipeline_history",
                  "pipeline_start", "pipeline_end"]
UNUSED_MEASURES = ["inv_dte", "actual_dot", "actual_dot_unit", "standard_dot",
                   "standard_dot_unit"]


def fault_columns() -> list[str]:
    return [f"{family}_{slot}" for family in FAULT_FAMILIES
            for slot in range(1, FAULT_SLOTS + 1)]


PRUNED_COLUMNS = fault_columns() + STATUS_COLUMNS + UNUSED_MEASURES

# The 56 categorical columns the label encoder fits, in its order.
ENCODED_COLUMNS = [
    "title_txt", "adr_typ", "district_cde", "sex_cde", "language_cde",
    "action_desc", "orig_ord_type_cde", "ord_type_cde", "ord_line_type_id",
    "hp_cde", "shp_type_cde", "cool_class_cde", "doc_type_cde",
    "line_discount_cde", "interact_cde", "pay_rspbl", "pay_rspbl_type",
    "main_supplier",
    "product_unit_container", "product_unit", "product_type",
    "product_availability", "product_dispension_type",
    "product_dispension_type_class", "product_company", "product_class_pcg",
    "product_description", "product_generics_code", "product_basename",
    "product_segment", "product_therapeutic_index_code",
    "product_atc_ephmra", "product_atc_who",
    "atc_who_level_1", "atc_who_level_2", "atc_who_level_3",
    "atc_who_level_4", "atc_who_level_5",
    "product_category_management",
    "category_management_level_1", "category_management_level_2",
    "category_management_level_3", "category_management_level_4",
    "category_management_level_5",
    "iqvia_stop", "pipeline_actual", "pipeline_history", "pipeline_start",
    "pipeline_end",
    "ART_BASENAME", "ART_FULLNAME", "ART_FORM", "CONCT", "mol_text",
    "mono_combi", "prev_product_atc",
]
