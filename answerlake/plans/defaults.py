"""Default job parameters for the reporting cycle."""

TEMPLATE = "Infrastructure Year End"
STATUS = "Completed"
START_DATE = "2020-06-30"
END_DATE = "2020-12-31"
AS_OF = "2021-06-30"

# Maps each key fund metric to its question text.
KEY_FIGURES = {
    "staff": "Number of investment staff",
    "gearing": "Gearing",
    "fee": "Management fee",
}
