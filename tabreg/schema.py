"""Column roles and expected types of the exam-score tables."""

from __future__ import annotations

from pyspark.sql import types as T

ID = "id"
TARGET = "exam_score"

NUMERIC_FEATURES = ["age", "study_hours", "class_attendance", "sleep_hours"]
CATEGORICAL_FEATURES = [
    "gender",
    "course",
    "internet_access",
    "sleep_quality",
    "study_method",
    "facility_rating",
    "exam_difficulty",
]

# Feature columns in stored order.
FEATURES = [
    "age",
    "gender",
    "course",
    "study_hours",
    "class_attendance",
    "internet_access",
    "sleep_hours",
    "sleep_quality",
    "study_method",
    "facility_rating",
    "exam_difficulty",
]

# Expected SQL type of every column of a labelled exam table, in stored order.
EXAM_TYPES = {
    "id": "bigint",
    "age": "bigint",
    "gender": "string",
    "course": "string",
    "study_hours": "double",
    "class_attendance": "double",
    "internet_access": "string",
    "sleep_hours": "double",
    "sleep_quality": "string",
    "study_method": "string",
    "facility_rating": "string",
    "exam_difficulty": "string",
    "exam_score": "double",
}

_SPARK_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}


def exam_struct(with_target: bool = True) -> T.StructType:
    """The exam table as a Spark schema."""
    fields = [
        T.StructField(name, _SPARK_TYPES[kind], True)
        for name, kind in EXAM_TYPES.items()
        if with_target or name != TARGET
    ]
    return T.StructType(fields)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)
