"""The 13 broad fields of education: delivered labels and short column codes, in label order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Broad field of education labels as delivered, and the short codes used as column names.
FIELD_LABELS: list[tuple[str, str]] = [
    ("01 Natural and Physical Sciences", "nat_phys_sci"),
    ("02 Information Technology", "info_tech"),
    ("03 Engineering and Related Technologies", "engineering"),
    ("04 Architecture and Building", "arch_build"),
    ("05 Agriculture, Environmental and Related Studies", "agri_env"),
    ("06 Health", "health"),
    ("07 Education", "education"),
    ("08 Management and Commerce", "mge_com"),
    ("09 Society and Culture", "soc_cult"),
    ("10 Creative Arts", "creat_art"),
    ("11 Food, Hospitality and Personal Services", "food_hosp"),
    ("12 Mixed Field Programmes", "mixed"),
    ("13 Non-award courses", "non_award"),
]

LABELS = [label for label, _ in FIELD_LABELS]
CODES = [code for _, code in FIELD_LABELS]


def field_code(label: Column) -> Column:
    """Short code of an exact field label; null for any other text."""
    mapping = F.create_map(*[F.lit(x) for pair in FIELD_LABELS for x in pair])
    return F.try_element_at(mapping, label)
