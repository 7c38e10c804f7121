"""Statistical models that use Spark for all passes over the data."""
