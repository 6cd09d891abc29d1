"""Notification messages that the watcher sends to a company's chat."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Messages are in Portuguese for the finance teams. Most are prefixes followed by details.
MISSING_FOLDER = "Pasta inexistente: "
MISSING_FILE = "Arquivo ausente: "
WATCHING_FOLDER = "Observando: "
POLLING_STARTED = "Polling iniciado"
FILES_CHANGED = "Mudança detectada:"
POLLED_CHANGE = "Mudança em: "
REFRESH_STARTED = "Atualização detectada"
REFRESH_SUCCEEDED = "Atualização concluída"
REFRESH_FAILED = "Falha: "


def build_message(prefix: str, *details: Column | str) -> Column:
    """Build a notification's `message` column from a fixed prefix followed by the details."""
    return F.concat(F.lit(prefix), *details).alias("message")
