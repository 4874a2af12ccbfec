"""Reading the telemetry tables from a relational database over JDBC.

The database schema names tables and columns in Portuguese and spells one
column two ways; each table is read in parallel by id range and renamed and
cast to the declared schema of ``canopy.sources.tables``. Connection options
(URL, user, password, driver) always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.sources.tables import SCHEMAS

# Database table name of each table.
TABLE_NAMES = {
    "sites": "estufas",
    "sensor_types": "tipos_sensores",
    "system_settings": "configuracoes_sistema",
    "sensors": "sensores",
    "readings": "leituras",
    "alerts": "alertas",
    "control_actions": "acoes_controle",
    "maintenance": "manutencoes",
    "crop_ranges": "parametros_culturas",
    "predictions": "predicoes_ml",
}

# Database column name of each column, per table; columns not listed keep their name.
COLUMN_NAMES = {
    "sites": {
        "name": "nome", "location": "localizacao", "area_m2": "area_m2", "crop": "tipo_cultura",
        "installed_at": "data_instalacao", "notes": "observacoes",
    },
    "sensor_types": {
        "code": "codigo", "name": "nome", "unit": "unidade_medida", "min_value": "valor_min",
        "max_value": "valor_max", "precision": "precisao", "description": "descricao",
    },
    "system_settings": {
        "key": "chave", "value": "valor", "value_type": "tipo_data", "description": "descricao",
        "category": "categoria", "editable": "editavel",
    },
    "sensors": {
        "site_id": "estufa_id", "sensor_type_id": "tipo_sensor_id", "sensor_code": "codigo_sensor",
        "gpio_pin": "pino_gpio", "location": "localizacao_sensor", "installed_at": "data_instalacao",
        "calibrated_at": "data_ultima_calibracao", "read_interval_s": "intervalo_leitura_segundos",
        "calibration_params": "parametros_calibracao",
    },
    "readings": {
        "value": "valor", "ts": "timestamp_leitura", "signal_quality": "qualidade_sinal", "status": "status_leitura",
    },
    "alerts": {
        "reading_id": "leitura_id", "alert_type": "tipo_alerta", "severity": "severidade", "value_read": "valor_lido",
        "expected_min": "valor_esperado_min", "expected_max": "valor_esperado_max", "message": "mensagem",
        "alert_ts": "timestamp_alerta", "resolved_ts": "timestamp_resolucao", "resolved": "resolvido",
        "action_taken": "acao_tomada", "responsible_user": "usuario_responsavel",
    },
    "control_actions": {
        "site_id": "estufa_id", "alert_id": "alerta_id", "action_type": "tipo_acao", "command_sent": "comando_enviado",
        "command_params": "parametros_comando", "executed_at": "timestamp_execucao", "duration_s": "duracao_segundos",
        "execution_status": "status_execucao", "result": "resultado",
    },
    "maintenance": {
        "maintenance_type": "tipo_manutencao", "maintenance_date": "data_manutencao", "start_time": "hora_inicio",
        "end_time": "hora_fim", "description": "descricao", "parts_replaced": "pecas_substituidas", "cost": "custo",
        "technician": "tecnico_responsavel", "notes": "observacoes",
    },
    "crop_ranges": {
        "crop": "tipo_cultura", "sensor_type_id": "tipo_sensor_id", "ideal_min": "valor_min_ideal",
        "ideal_max": "valor_max_ideal", "critical_min": "valor_min_critico", "critical_max": "valor_max_critico",
        "period": "periodo", "season": "estacao",
    },
    "predictions": {
        "site_id": "estufa_id", "prediction_type": "tipo_predicao", "predicted_at": "timestamp_predicao",
        "horizon_hours": "horizonte_horas", "predicted_value": "valor_predito", "confidence": "confianca",
        "features_used": "features_utilizadas", "model_version": "modelo_versao", "model_accuracy": "acuracia_modelo",
    },
}

# Columns without which a table's rows mean nothing; a source that lacks one is not that table.
REQUIRED_COLUMNS = {
    "sites": {"id", "name"},
    "sensor_types": {"id", "code"},
    "system_settings": {"key", "value"},
    "sensors": {"id", "site_id", "sensor_type_id", "sensor_code"},
    "readings": {"id", "sensor_id", "value", "ts"},
    "alerts": {"id", "reading_id", "alert_type", "alert_ts"},
    "control_actions": {"id", "site_id", "action_type", "executed_at"},
    "maintenance": {"id", "sensor_id", "maintenance_type", "maintenance_date"},
    "crop_ranges": {"id", "crop", "sensor_type_id"},
    "predictions": {"id", "site_id", "predicted_at", "predicted_value"},
}

# The sensors DDL spells the code column this way; the queries use the spelling above.
ALTERNATE_COLUMNS = {"sensors": {"sensor_code": ["codigo_sesnor"]}}


def conform_columns(raw: DataFrame, name: str) -> DataFrame:
    """Rename database columns to ours and cast them to the declared schema.

    Accepts either spelling of a column. A column the table lacks is null, or
    an error if it is a required one.
    """
    mapping = COLUMN_NAMES.get(name, {})
    alternates = ALTERNATE_COLUMNS.get(name, {})
    present = {c.lower(): c for c in raw.columns}
    cols = []
    for field in SCHEMAS[name].fields:
        candidates = [mapping.get(field.name, field.name), field.name, *alternates.get(field.name, [])]
        found = next((present[c.lower()] for c in candidates if c.lower() in present), None)
        if found is None and field.name in REQUIRED_COLUMNS.get(name, ()):
            raise ValueError(f"table {name} has no column {candidates[0]}")
        col = F.col(found) if found else F.lit(None)
        cols.append(col.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict,
    num_partitions: int = 64,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read table ``name`` over JDBC, split into ``num_partitions`` id ranges.

    ``bounds`` is the (lowest, highest) id to split on; when not given it is
    read from the table with one ``MIN``/``MAX`` query.
    """
    table = TABLE_NAMES[name]
    if bounds is None:
        probe = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=properties).first()
        bounds = (int(probe["lo"] or 0), int(probe["hi"] or 0))
    raw = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=bounds[0],
        upperBound=max(bounds[1], bounds[0] + 1),
        numPartitions=num_partitions,
        properties=properties,
    )
    return conform_columns(raw, name)
