"""Declared schemas of the report tables and the names of the record columns."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven columns of an accident record, in the order the analyses list them.
RECORD_COLUMNS = (
    "Time", "Day_of_week", "Age_band_of_driver", "Sex_of_driver", "Type_of_vehicle",
    "Area_accident_occured", "Weather_conditions", "Light_conditions", "Road_surface_type",
    "Cause_of_accident", "Accident_severity",
)

ENVIRONMENT_COLUMNS = ("Weather_conditions", "Light_conditions", "Road_surface_type")

AREA = "Area_accident_occured"
CAUSE = "Cause_of_accident"
SEVERITY = "Accident_severity"
TIME = "Time"
DAY = "Day_of_week"

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_TS, _D = T.TimestampType(), T.DateType()

ACCIDENT_REPORTS = T.StructType([
    T.StructField("report_id", _L), T.StructField("received_at", _TS),
    T.StructField("accident_date", _D), T.StructField("Time", _S),
    T.StructField("Day_of_week", _S), T.StructField("Age_band_of_driver", _S),
    T.StructField("Sex_of_driver", _S), T.StructField("Driving_experience", _S),
    T.StructField("Type_of_vehicle", _S), T.StructField("Area_accident_occured", _S),
    T.StructField("Road_surface_type", _S), T.StructField("Light_conditions", _S),
    T.StructField("Weather_conditions", _S), T.StructField("Number_of_vehicles_involved", _I),
    T.StructField("Number_of_casualties", _I), T.StructField("Cause_of_accident", _S),
    T.StructField("Accident_severity", _S),
])

PARTNER_REPORTS = T.StructType([
    T.StructField("partner_report_id", _L), T.StructField("agency", _S),
    T.StructField("received_at", _TS), T.StructField("Accident_severity", _S),
    T.StructField("Area_accident_occured", _S), T.StructField("Time", _S),
    T.StructField("Day_of_week", _S), T.StructField("accident_date", _D),
    T.StructField("Weather_conditions", _S), T.StructField("Light_conditions", _S),
    T.StructField("Road_surface_type", _S), T.StructField("Type_of_vehicle", _S),
    T.StructField("Sex_of_driver", _S), T.StructField("Age_band_of_driver", _S),
    T.StructField("Driving_experience", _S), T.StructField("Cause_of_accident", _S),
    T.StructField("Number_of_vehicles_involved", _I), T.StructField("Number_of_casualties", _I),
])

INCOMING_REPORTS = T.StructType(
    [f for f in ACCIDENT_REPORTS.fields if f.name != "Accident_severity"])

UPLOAD_LINES = T.StructType([
    T.StructField("upload_id", _L), T.StructField("file_name", _S),
    T.StructField("uploaded_at", _TS), T.StructField("line_no", _I),
    T.StructField("line", _S),
])

SCHEMAS = {
    "accident_reports": ACCIDENT_REPORTS,
    "partner_reports": PARTNER_REPORTS,
    "incoming_reports": INCOMING_REPORTS,
    "upload_lines": UPLOAD_LINES,
}
