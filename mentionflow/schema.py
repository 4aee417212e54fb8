"""The feed's fixed 27-column record schema.

Column order is the position of each field in a tab-separated segment line.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Record columns in field order; field 1 is the record time, field 23 the names.
RECORD_COLUMNS = [
    "gkgrecordid",
    "date",
    "source_collection_identifier",
    "source_common_name",
    "document_identifier",
    "counts",
    "v2_counts",
    "themes",
    "v2_themes",
    "locations",
    "v2_locations",
    "persons",
    "v2_persons",
    "organizations",
    "v2_organizations",
    "v2_tone",
    "dates",
    "gcam",
    "sharing_image",
    "related_images",
    "social_image_embeds",
    "social_video_embeds",
    "quotations",
    "all_names",
    "amounts",
    "translation_info",
    "extras",
]

DATE_FIELD = 1
NAMES_FIELD = 23
# A raw line must have fields 0..23 to carry a name list.
MIN_FIELDS = NAMES_FIELD + 1

_TYPES = {"date": T.TimestampType(), "source_collection_identifier": T.IntegerType()}

RECORD_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in RECORD_COLUMNS]
)


# Timestamp layout of record dates and segment stamps.
STAMP_FORMAT = "yyyyMMddHHmmss"
