"""Feather archives written by the earlier single-machine tools.

Four kinds exist: the task catalog, the temperatures, the voltage series and the daily battery
statistics, one file per site. Each file is decoded by the task that holds it (Arrow IPC), its columns
renamed to this library's names and cast to an explicit schema. Catalog archives hold their
times as text; text that is no time becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names used by the earlier tools, by archive kind: archive name -> our name.
ARCHIVE_COLUMNS = {
    "statistics": {
        "DateTime": "day", "Voltage_min": "voltage_min", "Voltage_max": "voltage_max",
        "Voltage_mean": "voltage_mean", "Voltage_std": "voltage_std",
    },
    "voltage": {
        "DateTime": "ts", "Voltage": "voltage", "Unit": "unit", "relay state": "relay_state",
        "Comment": "comment", "Power on": "power_on",
    },
    "temperature": {"Time": "time", "Temp": "temp", "ExtPowerVolt": "ext_power_volt"},
    "catalog": {
        "proj_name": "proj_name", "proj_date": "proj_date", "task_name": "task_name", "task_id": "task_id",
        "protocol": "protocol", "configuration": "configuration", "time_created": "time_created",
        "nECRdata": "n_ecr_data", "nDipoles": "n_dipoles", "nominal": "nominal", "completed_pct": "completed_pct",
        "Started": "started", "Completed": "completed", "Quit": "quit", "Acq_DelaySec": "acq_delay_sec",
        "Acq_TimeSec": "acq_time_sec", "CurrentLimitHighAmpere": "current_limit_high_ampere",
        "CurrentLimitLowAmpere": "current_limit_low_ampere",
        "ElectrodeResistanceBadLimitHighOhm": "electrode_resistance_bad_limit_high_ohm",
        "ElectrodeResistanceBadLimitLowOhm": "electrode_resistance_bad_limit_low_ohm",
        "ElectrodeTest": "electrode_test", "ElectrodeTestCurrentAmpere": "electrode_test_current_ampere",
        "Fullwaveform": "fullwaveform", "IP_OffTimeSec": "ip_off_time_sec", "MeasureMode": "measure_mode",
        "ON_time_sec": "on_time_sec", "OFF_time_sec": "off_time_sec", "first_log_event": "first_log_event",
        "last_log_event": "last_log_event",
    },
}

ARCHIVE_SCHEMAS = {
    "statistics": "day date, voltage_min double, voltage_max double, voltage_mean double, voltage_std double",
    "voltage": "ts timestamp, voltage double, unit string, relay_state int, comment string, power_on double",
    "temperature": "time timestamp, temp double, ext_power_volt double",
    "catalog": ("proj_name string, proj_date date, task_name string, task_id bigint, protocol string, "
                "configuration string, time_created timestamp, n_ecr_data bigint, n_dipoles bigint, nominal bigint, "
                "completed_pct double, started timestamp, completed timestamp, quit timestamp, acq_delay_sec double, "
                "acq_time_sec double, current_limit_high_ampere double, current_limit_low_ampere double, "
                "electrode_resistance_bad_limit_high_ohm double, electrode_resistance_bad_limit_low_ohm double, "
                "electrode_test_current_ampere double, ip_off_time_sec double, electrode_test string, "
                "fullwaveform string, measure_mode string, on_time_sec double, off_time_sec double, "
                "first_log_event timestamp, last_log_event timestamp"),
}


def archive_rows(rows: DataFrame, kind: str) -> DataFrame:
    """``rows`` with ``site_id`` and the columns of an archive of ``kind``, named and typed as those tools expect.

    Times have no zone (UTC), the project date is a time, and the log events of the catalog are text.
    """
    def value(ours: str, typ: str) -> Column:
        if ours in ("first_log_event", "last_log_event"):
            return F.date_format(ours, "yyyy-MM-dd HH:mm:ss")
        return F.col(ours).cast("timestamp_ntz") if typ == "timestamp" or ours == "proj_date" else F.col(ours)

    types = dict(rows.dtypes)
    return rows.select("site_id", *(value(ours, types[ours]).alias(theirs) for theirs, ours in ARCHIVE_COLUMNS[kind].items()))


def read_feather_archives(spark: SparkSession, path: str, kind: str, glob: str = "*.feather") -> DataFrame:
    """All archives of one ``kind`` below ``path``, with ``archive`` (file path) and ``error`` added.

    An archive that cannot be decoded gives one row that holds only these two.
    """
    names = ARCHIVE_COLUMNS[kind]
    target = spark.createDataFrame([], ARCHIVE_SCHEMAS[kind]).schema
    # Times pass through text, as archives hold them in either form.
    as_text = {f.name for f in target if f.dataType.typeName() in ("date", "timestamp")}
    decoded = [(f.name, "string" if f.name in as_text else f.dataType.simpleString()) for f in target]

    def decode(batches):
        import pyarrow as pa
        import pyarrow.ipc as ipc

        types = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64(), "int": pa.int32()}
        schema = pa.schema([(name, types[t]) for name, t in [("archive", "string"), ("error", "string"), *decoded]])

        def column(table, field):
            if field.name not in table.column_names:
                return pa.nulls(table.num_rows, field.type)
            values = table.column(field.name)
            if pa.types.is_timestamp(values.type):
                values = values.cast(pa.timestamp("us"), safe=False)
            return values.cast(field.type, safe=False)

        for batch in batches:
            for p, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                try:
                    table = ipc.open_file(pa.BufferReader(content)).read_all()
                    table = table.rename_columns([names.get(c, c) for c in table.column_names])
                    columns = [pa.array([p] * table.num_rows, pa.string()), pa.nulls(table.num_rows, pa.string()),
                               *(column(table, field) for field in list(schema)[2:])]
                except pa.ArrowException as e:
                    columns = [pa.array([p]), pa.array([str(e)]), *(pa.nulls(1, field.type) for field in list(schema)[2:])]
                yield from pa.Table.from_arrays(columns, schema=schema).to_batches()

    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .load(path).select("path", "content"))
    rows = files.mapInArrow(decode, ", ".join(f"{n} {t}" for n, t in [("archive", "string"), ("error", "string"), *decoded]))
    return rows.select("archive", "error", *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in target])


def site_of_archive(col: str = "archive"):
    """Site folder of an archive stored as ``.../<site_id>/<file>``."""
    return F.regexp_extract(F.col(col), r"/([^/]+)/[^/]+$", 1)
