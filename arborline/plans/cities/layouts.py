"""Per-city mappings from source properties to the common schema. Register a city in ``CITY_LAYOUTS`` or a JSON file."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, fields

from arborline.functions.sql import literal
from arborline.storage import Location, PathLike

UNKNOWN_SIZE = -1
SIZE_LABEL_PATTERN = r"(\d{1,9})-(\d{1,9})|(\d{1,9})\+|>(\d{1,9})"


def _parse_size_bounds(label: str) -> dict[str, int]:
    """Parse a size label: 'a-b' sets both bounds, 'a+' and '>a' only the lower. Missing bounds are ``UNKNOWN_SIZE``."""
    match = re.fullmatch(SIZE_LABEL_PATTERN, label)
    bounds = [int(group) for group in match.groups() if group] if match else []
    return dict(zip(("low", "high"), [*bounds, UNKNOWN_SIZE, UNKNOWN_SIZE]))


@dataclass(frozen=True)
class SizeLabels:
    """A property that holds size classes, and the labels that the city declares for it."""

    property: str
    declared: tuple[str, ...]


@dataclass(frozen=True)
class CityLayout:
    """The case-sensitive source property for each common column, or None if the city does not provide it."""

    name_common: str | None = None
    name_botanical: str | None = None
    tree_id: str | None = None
    house_number: str | None = None
    street: str | None = None
    # Alternative to house number and street: a single property with the address followed by the ``town`` name.
    full_address: str | None = None
    town: str | None = None
    diameter: SizeLabels | None = None
    diameter_inches: str | None = None
    height: SizeLabels | None = None
    value: str | None = None
    latitude_first: bool = False


Layouts = Mapping[str, CityLayout]

# The size classes that most of the cities use: trunk diameter in inches and height in feet.
DIAMETER_LABELS = ("0-6", "07-12", "13-18", "19-24", "25-30", "31+")
HEIGHT_LABELS = ("01-15", "15-30", "30-45", "45-60", "60+")

_DEFAULT_SIZES = {
    "diameter": SizeLabels("DBH", DIAMETER_LABELS),
    "height": SizeLabels("height", HEIGHT_LABELS),
}

# Keyed by the city's folder name.
CITY_LAYOUTS: Layouts = {
    "los-angeles-city": CityLayout("species"),
    "los-angeles-county": CityLayout("SPECIES", diameter_inches="DIAMETER"),
    "agoura-hills": CityLayout(
        "species", "botanical", "InventoryID", "Address", "Street", **_DEFAULT_SIZES
    ),
    "alhambra": CityLayout(
        "species", "BotanicalN", "Tree", "Address", "Street", **_DEFAULT_SIZES
    ),
    "arcadia": CityLayout(
        "COM_NAME", tree_id="TREE_ID", full_address="ADDR", town="ARCADIA"
    ),
    "artesia": CityLayout(
        "species", "BOTANICALN", "INVENTORYI", "ADDRESS", "STREET", **_DEFAULT_SIZES
    ),
    "bell-gardens": CityLayout(
        "species", "BOTANICALN", "INVENTORYI", "ADDRESS", "STREET", **_DEFAULT_SIZES
    ),
    "bellflower": CityLayout(
        "species",
        "botanical",
        "InventoryID",
        "Address",
        "Street",
        diameter=SizeLabels("DBH", (*DIAMETER_LABELS, "---")),
        height=SizeLabels("height", (*HEIGHT_LABELS, "---")),
        value="EstValue",
    ),
    "beverly-hills": CityLayout(
        "species",
        "BOTANICAL",
        "TREEID",
        "ADDRESS",
        "STREET",
        height=SizeLabels(
            "HEIGHT_RAN", ("1-15", "16-30", "31-45", "46-60", ">60", "------", "")
        ),
    ),
}


def read_layouts(*paths: PathLike) -> Layouts:
    """Read layouts from JSON files, each of which maps city folder names to :class:`CityLayout` fields."""
    layouts = {}
    for path in paths:
        for city, settings in json.loads(b"".join(Location.of(path).blocks())).items():
            sizes = {
                name: settings[name]
                for name in ("diameter", "height")
                if settings.get(name)
            }
            size_labels = {
                name: SizeLabels(size["property"], tuple(size["declared"]))
                for name, size in sizes.items()
            }
            layouts[city] = CityLayout(**settings | size_labels)
    return layouts


def _to_json_dict(setting: CityLayout | SizeLabels) -> dict:
    if isinstance(setting, SizeLabels):
        return {
            "property": setting.property,
            "declared": {
                label: _parse_size_bounds(label) for label in setting.declared
            },
        }
    return vars(setting)


def city_layout_expr(layouts: Layouts) -> str:
    """Build a SQL expression that looks up the layout struct for a row's ``city``, so one scan reads all cities.

    Each size's ``declared`` field maps a label to its ``low`` and ``high`` bounds.
    """
    size_type = (
        "struct<property: string, declared: map<string, struct<low: int, high: int>>>"
    )
    field_types = {
        "diameter": size_type,
        "height": size_type,
        "latitude_first": "boolean",
    }
    fields_ddl = ", ".join(
        f"{field.name}: {field_types.get(field.name, 'string')}"
        for field in fields(CityLayout)
    )
    layout_map = f"from_json({literal(json.dumps(dict(layouts), default=_to_json_dict))}, 'map<string, struct<{fields_ddl}>>')"
    return f"try_element_at({layout_map}, city)"
