"""Declared schemas of the clinical tables.

Column names follow the source system (Portuguese).  Every table is read with
its declared ``StructType``; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PATIENT_ATTRIBUTES = (
    "ic_sexo", "aa_nascimento", "cd_pais", "cd_uf", "cd_municipio", "cd_cepreduzido", "id_hospital",
)

PACIENTES = _struct(
    ("id_paciente", S), ("ic_sexo", S), ("aa_nascimento", I), ("cd_pais", S), ("cd_uf", S),
    ("cd_municipio", S), ("cd_cepreduzido", S), ("id_hospital", I), ("senha", S),
)

EXAMES = _struct(
    ("id_exame", L), ("id_paciente", S), ("id_atendimento", S), ("dt_coleta", D), ("de_origem", S),
    ("de_exame", S), ("de_analito", S), ("de_resultado", S), ("cd_unidade", S),
    ("de_valor_referencia", S), ("id_hospital", I), ("ts_recebido", TS),
)

DESFECHOS = _struct(
    ("id_paciente", S), ("id_atendimento", S), ("dt_atendimento", D), ("de_tipo_atendimento", S),
    ("id_clinica", I), ("de_clinica", S), ("dt_desfecho", D), ("de_desfecho", S), ("id_hospital", I),
)

VACINACAOCOVID = _struct(("id_paciente", S), ("vacina", S), ("dose", S))

VACINACAOCOVID_DATADA = _struct(("id_paciente", S), ("vacina", S), ("dose", S), ("dt_aplicacao", D))

CEPACOVID = _struct(("id_exame", L), ("cepa", S))

LOGACESSO = _struct(
    ("id", L), ("autor", S), ("carimbo_de_tempo", NTZ), ("operacao", S), ("tabela", S),
)

PACIENTES_MUDANCAS = _struct(
    ("nr_evento", L), ("ts_evento", TS), ("ts_chegada", TS), ("operacao", S), ("id_paciente", S),
    ("id_paciente_novo", S), ("ic_sexo", S), ("aa_nascimento", I), ("cd_pais", S), ("cd_uf", S),
    ("cd_municipio", S), ("cd_cepreduzido", S), ("id_hospital", I), ("senha", S),
)

EXAMES_MUDANCAS = _struct(
    ("nr_evento", L), ("ts_evento", TS), ("ts_chegada", TS), ("operacao", S), ("id_exame", L),
    ("id_paciente", S), ("id_atendimento", S), ("dt_coleta", S), ("de_origem", S), ("de_exame", S),
    ("de_analito", S), ("de_resultado", S), ("cd_unidade", S), ("de_valor_referencia", S),
    ("id_hospital", I),
)

TENTATIVAS_SENHA = _struct(
    ("nr_tentativa", L), ("ts_tentativa", TS), ("id_paciente", S), ("senha_digitada", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "pacientes": PACIENTES,
    "exames": EXAMES,
    "desfechos": DESFECHOS,
    "vacinacaocovid": VACINACAOCOVID,
    "vacinacaocovid_datada": VACINACAOCOVID_DATADA,
    "cepacovid": CEPACOVID,
    "logacesso": LOGACESSO,
    "pacientes_mudancas": PACIENTES_MUDANCAS,
    "exames_mudancas": EXAMES_MUDANCAS,
    "tentativas_senha": TENTATIVAS_SENHA,
}

# Declared keys of each table.
KEYS: dict[str, tuple[str, ...]] = {
    "pacientes": ("id_paciente",),
    "exames": ("id_exame",),
    "desfechos": ("id_paciente", "id_atendimento"),
    "logacesso": ("id",),
}

# Columns declared NOT NULL in the declared tables.
REQUIRED: dict[str, tuple[str, ...]] = {
    "logacesso": ("id", "autor", "carimbo_de_tempo", "operacao", "tabela"),
    "vacinacaocovid": ("id_paciente", "vacina", "dose"),
    "cepacovid": ("id_exame", "cepa"),
}

# char(n) widths of the declared tables.
WIDTHS: dict[str, dict[str, int]] = {
    "logacesso": {"autor": 50, "operacao": 8, "tabela": 30},
    "vacinacaocovid": {"dose": 1},
}

# Declared foreign keys: child table -> (child columns, parent table, parent columns).
FOREIGN_KEYS: dict[str, tuple[tuple[str, ...], str, tuple[str, ...]]] = {
    "vacinacaocovid": (("id_paciente",), "pacientes", ("id_paciente",)),
    "cepacovid": (("id_exame",), "exames", ("id_exame",)),
}
