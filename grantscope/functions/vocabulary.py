"""Fixed values of the model's free-text domains.

The data is Portuguese; these are the literal values the queries and
workflows compare with or write. Comparisons lower-case the column but keep
accents and blanks, so 'PÚBLICO' is public while 'público ' is not.
"""

# Funder types, as compared after lower-casing: public and private.
PUBLIC_FUNDER = "público"
PRIVATE_FUNDER = "privado"

# Scholarship category counted as doctoral, compared after lower-casing.
DOCTORAL_CATEGORY = "doutorado"

# Contract link types written by the workflows: stipend holder, promoted, cancelled.
LINK_STIPEND = "Bolsista"
LINK_PROMOTED = "Encerrado - Promovido"
LINK_CANCELLED = "Cancelado"

# Category and process-number prefix of a project-total scholarship row.
BUDGET_CATEGORY = "Orçamento Consolidado"
BUDGET_PROCESS_PREFIX = "TOTAL-"

# Suffix appended to the title of a closed project.
CLOSED_SUFFIX = " (ENCERRADO)"

# Body of the report filed on an emergency closure: reason, then affected contracts.
CLOSURE_REPORT_PREFIX = "Encerramento emergencial. Motivo: "
CLOSURE_REPORT_COUNT = ". Contratos afetados: "
