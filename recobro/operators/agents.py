"""Work of the collection agents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROMISE = "PROMESA DE PAGO"


def agent_productivity(gestores: DataFrame, gestiones: DataFrame, gestiones_gestor: DataFrame) -> DataFrame:
    """Contacts and promises obtained per agent; agents of the roster without contacts have 0.

    ``gestiones`` are Silver contacts.  A contact belongs to the agent named last for it;
    contacts without an agent are left out.
    """
    named = gestiones_gestor.where("gestion_id is not null and gestor_id is not null")
    # The latest load wins, then the smallest id.
    agents = named.groupBy("gestion_id").agg(F.max_by("gestor_id", F.struct("fecha_carga", -F.col("gestor_id"))).alias("gestor_id"))
    contacts = gestiones.groupBy("gestion_id").agg(F.max(F.coalesce(F.col("resultado") == PROMISE, F.lit(False))).alias("promised"))
    work = contacts.join(agents, "gestion_id").groupBy("gestor_id").agg(
        F.count("*").alias("n_gestiones"), F.count_if("promised").alias("n_promesas")
    )
    roster = gestores.groupBy("gestor_id").agg(F.min("nombre").alias("nombre"))
    return roster.join(work, "gestor_id", "full").select(
        "gestor_id", "nombre", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_gestiones", "n_promesas")]
    )
