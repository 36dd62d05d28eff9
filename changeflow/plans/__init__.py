"""Named queries. Each takes ``(spark, data_dir)``, reads the landed tables it needs
from ``data_dir`` and returns a DataFrame."""
