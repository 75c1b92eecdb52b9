"""Column expressions for parsing image URLs and file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions recognised as product images.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "gif", "bmp", "webp")

_IMAGE_PATH = rf"^(?:train|test)/([+-]?[0-9]++)\.(?i:{'|'.join(IMAGE_EXTENSIONS)})\z"
_PLAIN_FILE_NAME = r"^(?!\.\.?\z)[^/\x00]++\z"
_MAX_FILE_NAME_BYTES = 255


def extract_link_file_name(url: Column) -> Column:
    """Extract the last non-empty URL segment, including any query string; null if there is none."""
    return F.nullif(F.substring_index(F.rtrim(url, F.lit("/")), "/", -1), F.lit(""))


def extract_link_host(url: Column) -> Column:
    """Extract the lowercased text between ``://`` and the next slash; empty without ``://``."""
    return F.lower(F.regexp_extract(url, "://([^/]*)", 1))


def safe_file_name(file_name: Column) -> Column:
    """Return the name unchanged if it is a valid file name, otherwise a SHA-256-based name."""
    is_valid_name = file_name.rlike(_PLAIN_FILE_NAME)
    is_valid_length = F.octet_length(file_name) <= _MAX_FILE_NAME_BYTES
    hashed_name = F.concat(F.lit("escaped-"), F.sha2(file_name, 256))
    return F.when(is_valid_name & is_valid_length, file_name).otherwise(hashed_name)


def extract_top_folder(path: Column) -> Column:
    """Extract the first segment of a relative path."""
    return F.substring_index(path, "/", 1)


def extract_image_id(path: Column) -> Column:
    """Extract the product id from ``train/<id>.<extension>`` or ``test/...``; otherwise null."""
    return F.regexp_extract(path, _IMAGE_PATH, 1).try_cast("bigint")
