"""Schema of a reading: 30 nullable fields that describe one region at one point in time."""

from collections.abc import Iterable, Mapping

# (column name, data type in delimited files, source header) for each field, in file order.
_FIELD_SPECS = (
    ("region_code", "int", "Code INSEE région"),
    ("region", "string", "Région"),
    ("nature", "string", "Nature"),
    ("reading_date", "string", "Date"),
    ("reading_time", "string", "Heure"),
    ("date_time_raw", "string", "Date - Heure"),
    ("consumption_mw", "int", "Consommation (MW)"),
    ("thermal_mw", "int", "Thermique (MW)"),
    ("nuclear_mw", "int", "Nucléaire (MW)"),
    ("wind_mw", "int", "Eolien (MW)"),
    ("solar_mw", "int", "Solaire (MW)"),
    ("hydro_mw", "int", "Hydraulique (MW)"),
    ("pumping_mw", "int", "Pompage (MW)"),
    ("bioenergy_mw", "int", "Bioénergies (MW)"),
    ("exchange_mw", "int", "Ech. physiques (MW)"),
    ("battery_charge", "string", "Stockage batterie"),
    ("battery_discharge", "string", "Déstockage batterie"),
    ("tco_thermal_pct", "double", "TCO Thermique (%)"),
    ("tch_thermal_pct", "double", "TCH Thermique (%)"),
    ("tco_nuclear_pct", "double", "TCO Nucléaire (%)"),
    ("tch_nuclear_pct", "double", "TCH Nucléaire (%)"),
    ("tco_wind_pct", "double", "TCO Eolien (%)"),
    ("tch_wind_pct", "double", "TCH Eolien (%)"),
    ("tco_solar_pct", "double", "TCO Solaire (%)"),
    ("tch_solar_pct", "double", "TCH Solaire (%)"),
    ("tco_hydro_pct", "double", "TCO Hydraulique (%)"),
    ("tch_hydro_pct", "double", "TCH Hydraulique (%)"),
    ("tco_bioenergy_pct", "double", "TCO Bioénergies (%)"),
    ("tch_bioenergy_pct", "double", "TCH Bioénergies (%)"),
    ("trailing_empty", "string", "Column 68"),
)
# The yearly files use this header for the trailing empty column instead.
YEARLY_PLACEHOLDER_HEADER = "Column 30"

FIELDS = tuple(name for name, _, _ in _FIELD_SPECS)
FILE_TYPES = {name: data_type for name, data_type, _ in _FIELD_SPECS}
TABLE_TYPES = {**FILE_TYPES, "region_code": "bigint"}
HEADERS = {name: header for name, _, header in _FIELD_SPECS}
HEADER_TO_COLUMN = {header: name for name, header in HEADERS.items()} | {
    YEARLY_PLACEHOLDER_HEADER: "trailing_empty"
}

READING_KEY = ("region_code", "reading_date", "reading_time")
LABEL = "consumption_mw"
MIX_COLUMNS = (
    "thermal_mw",
    "nuclear_mw",
    "wind_mw",
    "solar_mw",
    "hydro_mw",
    "pumping_mw",
    "bioenergy_mw",
)
SUM_COLUMNS = (LABEL, *MIX_COLUMNS)
MEASURES = FIELDS[FIELDS.index(LABEL) : FIELDS.index("trailing_empty")]
CALENDAR_COLUMNS = ("year", "month", "day", "hour", "day_of_week")

# Model features in training order, and the subset that is available at forecast time.
FEATURES = ("region_code", *MEASURES[1:], *CALENDAR_COLUMNS)
FORECAST_TIME_FEATURES = ("region_code", *CALENDAR_COLUMNS)
NUMERIC_COLUMNS = (LABEL, *FEATURES)


def to_ddl(types: Mapping[str, str], columns: Iterable[str] | None = None) -> str:
    """Build a DDL schema string for `columns`, defaulting to all columns in `types`."""
    return ", ".join(f"`{name}` {types[name]}" for name in columns or types)
