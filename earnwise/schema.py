"""Column names, types, source header spellings and cleaning vocabularies of the income survey.

The survey has two tables of one shape: labelled training rows and unlabelled score rows. Every
job in this package refers to columns by the snake_case names defined here.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "instance"
LABEL = "income"
LOADED_AT = "received_at"
ORIGIN = "origin"

# The survey columns in table order, with their stored types.
SURVEY_FIELDS: list[tuple[str, T.DataType]] = [
    ("instance", T.LongType()),
    ("year_of_record", T.LongType()),
    ("housing", T.StringType()),
    ("crime_level", T.LongType()),
    ("work_experience", T.StringType()),
    ("satisfaction", T.StringType()),
    ("gender", T.StringType()),
    ("age", T.LongType()),
    ("country", T.StringType()),
    ("city_size", T.LongType()),
    ("profession", T.StringType()),
    ("degree", T.StringType()),
    ("wears_glasses", T.LongType()),
    ("hair_color", T.StringType()),
    ("height_cm", T.LongType()),
    ("extra_income", T.StringType()),
    ("income", T.DoubleType()),
    ("received_at", T.TimestampType()),
]

SURVEY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SURVEY_FIELDS])
SURVEY_COLUMNS = [n for n, _ in SURVEY_FIELDS]

# The 17 columns of a survey file, in file order (no load time).
SOURCE_COLUMNS = SURVEY_COLUMNS[:-1]

# Header names of a survey file, in file order, spelled exactly as the source files spell them.
SOURCE_HEADER = [
    "Instance",
    "Year of Record",
    "Housing Situation",
    "Crime Level in the City of Employement",
    "Work Experience in Current Job [years]",
    "Satisfation with employer",
    "Gender",
    "Age",
    "Country",
    "Size of City",
    "Profession",
    "University Degree",
    "Wears Glasses",
    "Hair Color",
    "Body Height [cm]",
    "Yearly Income in addition to Salary (e.g. Rental Income)",
    "Total Yearly Income [EUR]",
]

# Header of an answer file: an id column and the predicted income.
ANSWER_HEADER = ["Instance", "Total Yearly Income [EUR]"]

# The eight categories that are replaced by their mean income.
ENCODED_COLUMNS = [
    "profession",
    "country",
    "degree",
    "gender",
    "housing",
    "work_experience",
    "satisfaction",
    "hair_color",
]

# Whole-number attributes.
INTEGER_FEATURES = ["year_of_record", "crime_level", "age", "city_size", "wears_glasses", "height_cm"]

# Marker that stands for a missing text value once text nulls are filled; it never equals the text "0".
MISSING = "__missing__"

# Junk tokens that mean "unknown", per column, and the marker each collapses to.
SENTINELS: dict[str, tuple[list[str], str]] = {
    "housing": (["0", "nA"], "unknownHS"),
    "gender": (["0", "unknown"], "unknownG"),
    "hair_color": (["0", "Unknown", "nan"], "unknownHC"),
}

# Spellings merged into one value, per column.
ALIASES: dict[str, dict[str, str]] = {"gender": {"f": "female"}}

# Markers for nulls of the category columns.
NULL_MARKERS = {
    "profession": "unknownP",
    "gender": "unknownG",
    "hair_color": "unknownHC",
    "satisfaction": "unknown",
}

# Tokens a survey file uses for a missing field (whole field, case-sensitive).
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

TRAIN_TABLE = "income_train"
SCORE_TABLE = "income_score"
LINES_TABLE = "income_lines"
GRID_TABLE = "search_grid"
INTERVIEWS_TABLE = "interviews"
