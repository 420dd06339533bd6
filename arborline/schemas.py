"""Input table schemas: column names, SQL types and CSV header mappings."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Table:
    """A table schema. ``types`` maps columns to SQL types; ``headers`` maps columns to CSV headers."""

    name: str
    types: Mapping[str, str]
    headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )


def _define_csv_table(name: str, *columns: tuple[str, str, str]) -> Table:
    """Define a CSV-sourced table from (column, type, header) tuples. ``row_no`` preserves the record order."""
    types = {column: sql_type for column, sql_type, _ in columns}
    return Table(
        name,
        {"row_no": "bigint", **types},
        {column: header for column, _, header in columns},
    )


# An array of lines or rings, each an array of vertices.
GEOMETRY_TYPE = "array<array<struct<x: double, y: double>>>"

# Columns that identify a map feature in reports; shapefile features have all three.
FEATURE_LINEAGE_COLUMNS = ("feature_no", "layer_path", "record_no")

# The city's inventory export. Column order and headers match the city's data portal.
INVENTORY = _define_csv_table(
    "tree_inventory",
    ("tree_id", "bigint", "Tree ID"),
    ("date_modified", "string", "Date Modified"),
    ("species_id", "bigint", "Species ID"),
    ("name_botanical", "string", "Name Botanical"),
    ("name_common", "string", "Name Common"),
    ("height_group", "int", "Height Group"),
    ("height_min", "int", "Height Min"),
    ("height_max", "int", "Height Max"),
    ("dbh_group", "int", "DBH Group"),
    ("dbh_min", "int", "DBH Min"),
    ("dbh_max", "int", "DBH Max"),
    ("district", "bigint", "District"),
    ("location_text", "string", "Location"),
    ("latitude", "double", "Latitude"),
    ("longitude", "double", "Longitude"),
    ("address", "string", "Address"),
    ("street", "string", "Street"),
    ("on_address", "string", "On Address"),
    ("on_street", "string", "On Street"),
    ("tree_number", "int", "Tree Number"),
    ("location_description", "string", "Location Description"),
    ("census_tract", "int", "Census Tracts"),
    ("census_zipcode", "int", "california_census_zipcodes"),
)

# The manually maintained species spreadsheet, with its original headers.
SPECIES = _define_csv_table(
    "species_attributes",
    ("species_id", "bigint", "Species ID"),
    ("botanical_name", "string", "botanical_name"),
    ("eol_id", "bigint", "EOL_ID"),
    ("family_botanical_name", "string", "family_botanical_name"),
    ("family_common_name", "string", "family_common_name"),
    ("shade_production", "string", "shade_production"),
    ("irrigation_requirements", "string", "Irrigation_Requirements"),
    ("tree_form", "string", "form"),
    ("tree_type", "string", "type"),
    ("nativity", "string", "native"),
    ("iucn_status", "string", "simplified_IUCN_status"),
    ("ipc_rating", "string", "Cal_IPC_rating"),
    ("ipc_url", "string", "Cal_IPC_url"),
    ("eol_url", "string", "EOL_overview_URL"),
)

# The manually maintained register of heritage trees.
HERITAGE = _define_csv_table(
    "heritage_trees",
    ("tree_id", "bigint", "tree_id"),
    ("heritage_number", "int", "heritage_number"),
    ("year_added", "int", "year_added"),
    ("heritage_text", "string", "text"),
)

# Each update contains the full after-image of these inventory columns.
UPDATED_COLUMNS = (
    "species_id",
    "name_botanical",
    "name_common",
    "height_min",
    "height_max",
    "dbh_min",
    "dbh_max",
    "district",
    "latitude",
    "longitude",
    "address",
    "street",
    "location_description",
)

UPDATES = Table(
    "tree_updates",
    {
        "update_id": "bigint",
        "received_at": "timestamp",
        "modified_at": "timestamp",
        "tree_id": "bigint",
        "is_deleted": "boolean",
        **{column: INVENTORY.types[column] for column in UPDATED_COLUMNS},
    },
)

PLANTING = Table(
    "planting_segments",
    {
        "feature_no": "bigint",
        "layer": "string",
        "segment": "string",
        "plant_year": "double",
        "replace_species": "string",
        "full_name": "string",
        "left_from": "int",
        "left_to": "int",
        "right_from": "int",
        "right_to": "int",
        "geom_type": "string",
        "geom_lines": GEOMETRY_TYPE,
    },
)

PRUNING = Table(
    "pruning_segments",
    {
        "feature_no": "bigint",
        "source_layer": "string",
        "segment": "string",
        "cycle_no": "string",
    },
)
ZONES = Table(
    "pruning_zones",
    {"feature_no": "bigint", "zone_id": "bigint", "geom_rings": GEOMETRY_TYPE},
)
LAYER_FILES = Table("layer_files", {"file_path": "string", "file_bytes": "binary"})
RELEASE_LAYER_FILES = Table("release_layer_files", LAYER_FILES.types)
RATINGS = Table(
    "species_ratings",
    {"row_no": "bigint", "botanical_name": "string", "rating_group": "int"},
)
CITY_FEATURES = Table(
    "city_features",
    {"feature_no": "bigint", "file_path": "string", "feature_json": "string"},
)
MEDIA_PAGES = Table(
    "media_pages", {"eol_id": "bigint", "http_status": "int", "response_body": "string"}
)
MEDIA_IMAGES = Table(
    "media_images",
    {"image_url": "string", "http_status": "int", "image_bytes": "binary"},
)
EXPORT_FILES = Table(
    "export_files",
    {
        "file_id": "bigint",
        "file_path": "string",
        "landed_at": "timestamp",
        "file_text": "string",
    },
)
RECORD_FILES = Table("record_files", EXPORT_FILES.types)
