"""Ingest, enrich, analyse and publish street-tree inventories on Spark."""

import argparse
import dataclasses
import inspect
import logging
import re
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from arborline import schemas
from arborline.plans.cities.harmonise import harmonise_sources
from arborline.plans.cities.inference import propose_layouts
from arborline.plans.cities.layouts import CITY_LAYOUTS, read_layouts
from arborline.plans.ingest.download import download_inventory
from arborline.plans.ingest.exports import (
    HERITAGE_EXPORTS,
    INVENTORY_EXPORTS,
    load_exports,
)
from arborline.plans.ingest.mirror import mirror_landings
from arborline.plans.ingest.reprojection import read_in_state_plane, reproject_layers
from arborline.plans.ingest.shapefiles import (
    ingest_layers,
    layers_from_shapefiles,
    read_shapefiles,
)
from arborline.plans.media.duplicates import MAX_HAMMING_DISTANCE, group_images
from arborline.plans.media.images import MediaService, recorded_service
from arborline.plans.media.nightly import MediaStore
from arborline.plans.media.pages import MediaSettings
from arborline.plans.release import stage_files
from arborline.plans.release.job import (
    MEDIA,
    RECORDS,
    SKIPPED_LAYERS,
    SPATIAL,
    Release,
    release_exports,
    run_release,
)
from arborline.plans.release.layer_refresh import LayeredRelease
from arborline.plans.release.links import check_site
from arborline.plans.release.merge import StoredRelease
from arborline.plans.release.publish import publish_finished, publish_merged
from arborline.plans.release.records import CITY, STATE, Catalogue, releasable
from arborline.plans.spatial.schedules import Layers, load_layers
from arborline.plans.species.audit import audit_species
from arborline.queries import discover_queries
from arborline.session import build_session
from arborline.sinks.tables import write_table
from arborline.sinks.versions import get_current_version, new_version_name, read_pointer
from arborline.sources.fetchers import ConditionalFetcher, HttpFetcher
from arborline.sources.files import (
    with_landing_metadata,
    list_landed_files,
    read_binary_files,
    read_landed_files,
)
from arborline.sources.geojson import read_feature_collections
from arborline.sources.paged_csv import PAGE_SIZE
from arborline.sources.tables import ERROR_COLUMNS, read_input
from arborline.storage import Location
from arborline.streaming.activity import CrewVisits, DistrictActivity
from arborline.streaming.alerts import SpeciesAlerts
from arborline.streaming.enrichment import SpatialEnrichment
from arborline.streaming.job import read_update_stream
from arborline.streaming.upserts import ExportIngest, InventoryUpsert
from arborline.streaming.vacancies import SiteVacancies
from arborline.strict import raise_if_not_empty

TABLES = {
    "inventory": schemas.INVENTORY,
    "species": schemas.SPECIES,
    "heritage": schemas.HERITAGE,
    "updates": schemas.UPDATES,
}
EXPORT_KINDS = {kind.folder: kind for kind in (INVENTORY_EXPORTS, HERITAGE_EXPORTS)}
STREAMING_JOBS = {
    "upsert": InventoryUpsert,
    "exports": ExportIngest,
    "alerts": SpeciesAlerts,
    "enrich": SpatialEnrichment,
    "activity": DistrictActivity,
    "visits": CrewVisits,
    "vacancies": SiteVacancies,
}
POLL_INTERVAL_SECONDS = 30


class UsageError(Exception):
    """An option that this use of a command needs is missing."""


def _table(spark: SparkSession, options: Namespace, name: str) -> DataFrame:
    source = getattr(options, name)
    if not source:
        raise UsageError(f"--{name} is required")
    if name != "inventory":
        return read_input(spark, source, TABLES[name])
    if re.match(r"https?://", source, re.IGNORECASE):
        store = (
            Location.of(options.output)
            / "downloads"
            / (options.run_id or new_version_name())
        )
        return download_inventory(
            spark, source, HttpFetcher(), store, options.page_size
        ).drop("page_no", "record_no")
    return read_input(
        spark,
        source,
        TABLES[name],
        multi_line=not options.single_line_records,
        mark_ragged=True,
    )


def _load_catalogue(spark: SparkSession, options: Namespace) -> Catalogue:
    return Catalogue(
        _table(spark, options, "species"),
        _table(spark, options, "heritage"),
        options.city,
        options.state,
    )


def _load_layers(spark: SparkSession, options: Namespace) -> Layers:
    if options.shapefiles:
        parsed = read_in_state_plane(spark, options.shapefiles)
        return layers_from_shapefiles(
            parsed, Location.of(options.output) / SKIPPED_LAYERS, options.strict
        )
    if options.layer_tables:
        return load_layers(spark, options.layer_tables)
    raise UsageError("--shapefiles or --layer-tables is required")


def _create_media_service(spark: SparkSession, options: Namespace) -> MediaService:
    names = [field.name for field in dataclasses.fields(MediaSettings)]
    settings = MediaSettings(**{name: getattr(options, name) for name in names})
    store = options.media_store and MediaStore(spark, options.media_store)
    if options.page_url:
        fetcher = ConditionalFetcher if store else HttpFetcher
        service = MediaService(
            *(
                fetcher(url, options.max_in_flight)
                for url in (options.page_url, "{key}")
            ),
            settings,
        )
        return (
            store.through(
                service, getattr(options, "run_id", None) or new_version_name()
            )
            if store
            else service
        )
    if store:
        return store.offline(settings)
    if options.recorded_media:
        return dataclasses.replace(
            recorded_service(spark, options.recorded_media), settings=settings
        )
    raise UsageError("--page-url, --media-store or --recorded-media is required")


def release(spark: SparkSession, options: Namespace) -> None:
    """Build the map index, the tree documents and the images."""
    if options.only:
        _run_release_stage(spark, options)
        return
    run_release(
        *(
            _table(spark, options, name)
            for name in ("inventory", "species", "heritage")
        ),
        options.output,
        city=options.city,
        state=options.state,
        spatial=_load_layers(spark, options) if options.spatial else None,
        media=_create_media_service(spark, options) if options.media else None,
        strict=options.strict,
        run_id=options.run_id,
        bundled=options.bundled,
    )


def _run_release_stage(spark: SparkSession, options: Namespace) -> None:
    run = Release(spark, options.output, options.run_id)
    before_media = SPATIAL if options.spatial else RECORDS
    if options.only == RECORDS:
        run.make_records(
            _table(spark, options, "inventory"), _load_catalogue(spark, options)
        )
    elif options.only == SPATIAL:
        run.add_schedules(_load_layers(spark, options), options.strict)
    elif options.only == MEDIA:
        run.fetch_images(_create_media_service(spark, options))
        run.add_images(after=before_media)
    else:
        run.write_site(
            after=MEDIA if options.media else before_media, bundled=options.bundled
        )


def release_landed(spark: SparkSession, options: Namespace) -> None:
    """Build the basic release from a folder with inventory/*.csv and heritage/*.csv."""
    landings = list_landed_files(spark, options.input, ".csv")
    species = _table(spark, options, "species")
    release_exports(
        landings, species, options.output, options.city, options.state, options.bundled
    )


def records(spark: SparkSession, options: Namespace) -> None:
    """Write the inventory's tree records as JSON arrays, for the 'stage' command or another program to extend."""
    stage_files.make_records(
        _table(spark, options, "inventory"),
        _load_catalogue(spark, options),
        options.output,
    )


def stage(spark: SparkSession, options: Namespace) -> None:
    """Run one release stage on a folder of JSON arrays of tree records, or on another stage's output folder."""
    handed_on = Location.of(options.input) / "records"
    files = read_landed_files(
        spark,
        get_current_version(handed_on) if read_pointer(handed_on) else options.input,
        ".json",
    )
    if options.name == SPATIAL:
        stage_files.add_schedules(files, _load_layers(spark, options), options.output)
    elif options.name == MEDIA:
        stage_files.add_images(
            files, _create_media_service(spark, options), options.output
        )
    else:
        stage_files.split_records(files, options.output)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Copy what is new or changed in a finished release to the serving folder."""
    publish_finished(
        spark, options.input, options.output, options.index_in_parts
    ).groupBy("action").count().show()


def check_links(spark: SparkSession, options: Namespace) -> None:
    """Follow the links of a built site's folder, report those that are broken, and fail if there are any."""
    site = (
        get_current_version(options.input)
        if read_pointer(options.input)
        else options.input
    )
    raise_if_not_empty(
        check_site(spark, site, options.output).where("NOT found").select("path"),
        "broken links",
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Start a stored release, or bring one up to the species sheet and heritage register; then merge any updates."""
    stored = StoredRelease(spark, options.output, _load_catalogue(spark, options))
    if stored.last_batch < 0:
        stored.start(
            releasable(
                _table(spark, options, "inventory"),
                Location.of(options.output) / "unusable_records",
            )
        )
    else:
        stored.follow_catalogue()
    if options.updates:
        stored.merge(_table(spark, options, "updates"))
    if options.publish:
        publish_merged(spark, stored, options.publish)


def refresh_layers(spark: SparkSession, options: Namespace) -> None:
    """Start a stored release from an inventory and its layers or, given only layers, bring it up to that edition."""
    stored = LayeredRelease(spark, options.output)
    layers = _load_layers(spark, options)
    if options.inventory:
        inventory = releasable(
            _table(spark, options, "inventory"),
            Location.of(options.output) / "unusable_records",
        )
        stored.start(inventory, _load_catalogue(spark, options), layers)
    else:
        stored.refresh(layers)
    if options.site:
        stored.write_site()
    if options.publish:
        publish_merged(spark, stored, options.publish)


def audit(spark: SparkSession, options: Namespace) -> None:
    """Write the inventory records whose species id is unknown as CSV."""
    inventory = _table(spark, options, "inventory").drop(*ERROR_COLUMNS)
    audit_species(inventory, _table(spark, options, "species"), options.output)


def harmonise(spark: SparkSession, options: Namespace) -> None:
    """Turn a folder with one GeoJSON collection per city folder into one table."""
    known = {**CITY_LAYOUTS, **read_layouts(*options.layouts)}
    if unknown := {*options.cities, *options.latitude_first} - known.keys():
        raise UsageError(f"no layout for {', '.join(sorted(unknown))}")
    swapped = {
        city: dataclasses.replace(known[city], latitude_first=True)
        for city in options.latitude_first
    }
    layouts = {city: swapped.get(city, known[city]) for city in options.cities or known}
    harmonise_sources(
        read_feature_collections(spark, options.input),
        options.output,
        layouts,
        options.strict,
    )


def infer_layouts(spark: SparkSession, options: Namespace) -> None:
    """Propose a layout for every GeoJSON file in a folder of city folders, for 'harmonise --layouts'."""
    propose_layouts(
        read_feature_collections(spark, options.input),
        _table(spark, options, "inventory"),
        options.output,
    )


def reproject(spark: SparkSession, options: Namespace) -> None:
    """Convert a folder's shapefile layers to degrees, each from the system in its .prj file."""
    reproject_layers(spark, options.input, options.output, options.strict)


def similar_images(spark: SparkSession, options: Namespace) -> None:
    """Group the look-alikes in a Parquet table of downloaded images, and resize each distinct file once."""
    group_images(
        read_input(spark, options.input, schemas.MEDIA_IMAGES),
        options.output,
        options.max_difference,
    )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Load a folder's inventory/*.csv, its heritage/*.csv or its shapefile layers into a table."""
    if options.kind in EXPORT_KINDS:
        load_exports(
            list_landed_files(spark, options.input, ".csv"),
            EXPORT_KINDS[options.kind],
            options.output,
        )
    else:
        ingest_layers(read_shapefiles(spark, options.input), options.output)


def mirror(spark: SparkSession, options: Namespace) -> None:
    """Copy a landing folder's new and changed files to a mirror, byte for byte."""
    mirror_landings(
        with_landing_metadata(read_binary_files(spark, options.input)), options.output
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on a folder of update files or, for 'exports', of landed CSV files."""
    needs = {
        "alerts": lambda: [_table(spark, options, "species")],
        "enrich": lambda: [_load_layers(spark, options)],
    }
    job = STREAMING_JOBS[options.job](
        spark, options.output, *needs.get(options.job, list)()
    )
    if isinstance(job, ExportIngest):
        job.drain(job.take_in(options.input))
        while options.follow:
            time.sleep(POLL_INTERVAL_SECONDS)
            job.drain(job.take_in(options.input))
    elif options.follow:
        job.start(read_update_stream(spark, options.input))
        spark.streams.awaitAnyTermination()
    else:
        job.drain(read_update_stream(spark, options.input))


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a folder of Parquet tables and store its result."""
    write_table(
        discover_queries()[options.name](spark, options.input), options.output
    ).show()


def _add_table_args(command: ArgumentParser, *names: str) -> None:
    for name in names:
        forms = (
            "Parquet, a .csv file or a web address"
            if name == "inventory"
            else "Parquet or a .csv file"
        )
        command.add_argument(f"--{name}", metavar="PATH", help=f"the {name}: {forms}")
    if "inventory" in names:
        command.add_argument(
            "--single-line-records",
            action="store_true",
            help="no inventory cell spans lines: read its CSV in one pass",
        )
        command.add_argument(
            "--page-size",
            type=int,
            default=PAGE_SIZE,
            help="records per request to a web address",
        )
        command.add_argument(
            "--run-id",
            help="pass the id of a run that stopped to keep its pages and finished stages",
        )


def _add_location_args(command: ArgumentParser) -> None:
    command.add_argument("--city", default=CITY)
    command.add_argument("--state", default=STATE)


def _add_bundling_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--bundled",
        action="store_true",
        help="store the tree documents in bundles, not a file each",
    )


def _add_layer_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--shapefiles",
        metavar="FOLDER",
        help="the planting, pruning and zone layers as shapefiles",
    )
    command.add_argument(
        "--layer-tables",
        metavar="FOLDER",
        help="or a data folder that has them as Parquet tables",
    )
    command.add_argument(
        "--strict",
        action="store_true",
        help="fail on unreadable layers and unusable features",
    )


def _add_media_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--page-url", metavar="URL", help="a species' media page, with {key} for its id"
    )
    command.add_argument(
        "--media-store",
        metavar="FOLDER",
        help="keeps media between runs; without --page-url, nothing else is asked",
    )
    command.add_argument(
        "--recorded-media",
        metavar="FOLDER",
        help="or a data folder with recorded answers",
    )
    command.add_argument("--max-in-flight", type=int, default=HttpFetcher.max_in_flight)
    for field in dataclasses.fields(MediaSettings):
        command.add_argument(
            f"--{field.name.replace('_', '-')}", type=field.type, default=field.default
        )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="arborline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable[[SparkSession, Namespace], None],
        reads_folder: bool = True,
        epilog: str = "",
    ) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=run)
        if reads_folder:
            command.add_argument("--input", required=True, metavar="FOLDER")
        command.add_argument("--output", required=True, metavar="FOLDER")
        return command

    command = add(release, reads_folder=False)
    _add_table_args(command, "inventory", "species", "heritage")
    _add_location_args(command)
    command.add_argument(
        "--spatial", action="store_true", help="add segments, schedules and zones"
    )
    _add_layer_args(command)
    command.add_argument("--media", action="store_true", help="add species images")
    _add_media_args(command)
    _add_bundling_args(command)
    command.add_argument(
        "--only",
        choices=[RECORDS, SPATIAL, MEDIA, "site"],
        help="run one stage on stored output",
    )

    command = add(release_landed)
    _add_table_args(command, "species")
    _add_location_args(command)
    _add_bundling_args(command)

    command = add(records, reads_folder=False)
    _add_table_args(command, "inventory", "species", "heritage")
    _add_location_args(command)

    command = add(stage)
    command.add_argument("name", choices=[SPATIAL, MEDIA, "split"])
    _add_layer_args(command)
    _add_media_args(command)

    add(publish).add_argument(
        "--index-in-parts",
        action="store_true",
        help="write only the changed parts of the index",
    )
    add(check_links)

    command = add(merge, reads_folder=False)
    _add_table_args(command, *TABLES)
    _add_location_args(command)
    command.add_argument(
        "--publish",
        metavar="TARGET",
        help="then bring the served folder up to date with the edits",
    )

    command = add(refresh_layers, reads_folder=False)
    _add_table_args(command, "inventory", "species", "heritage")
    _add_location_args(command)
    _add_layer_args(command)
    command.add_argument(
        "--site",
        action="store_true",
        help="then write the map index and the tree documents",
    )
    command.add_argument(
        "--publish",
        metavar="TARGET",
        help="then copy the affected trees' files to the served folder",
    )

    _add_table_args(add(audit, reads_folder=False), "inventory", "species")

    command = add(harmonise)
    cities = {"nargs": "+", "default": [], "metavar": "CITY"}
    command.add_argument("--cities", help="replace only these", **cities)
    command.add_argument(
        "--latitude-first", help="those that store latitude before longitude", **cities
    )
    command.add_argument(
        "--layouts",
        nargs="+",
        default=[],
        metavar="FILE",
        help="JSON layouts of further cities",
    )
    command.add_argument(
        "--strict",
        action="store_true",
        help="fail on two files for a city or too many size labels",
    )

    _add_table_args(add(infer_layouts), "inventory")
    add(reproject).add_argument(
        "--strict", action="store_true", help="fail on an unsupported coordinate system"
    )
    add(similar_images).add_argument(
        "--max-difference",
        type=int,
        default=MAX_HAMMING_DISTANCE,
        help="in bits, of 120",
    )
    add(ingest).add_argument("kind", choices=[*EXPORT_KINDS, "layers"])
    add(mirror)

    command = add(stream)
    command.add_argument("job", choices=STREAMING_JOBS)
    command.add_argument(
        "--follow",
        action="store_true",
        help="keep running instead of stopping once caught up",
    )
    _add_table_args(command, "species")
    _add_layer_args(command)

    queries = discover_queries()
    listing = "\n".join(
        f"{name}\n    {inspect.getdoc(function)}" for name, function in queries.items()
    )
    add(query, epilog=listing).add_argument("name", choices=queries, metavar="NAME")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("arborline").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except UsageError as error:
        parser.error(str(error))
