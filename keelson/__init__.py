"""keelson: a Spark-native medallion warehouse for CRM and ERP sales extracts.

Raw extracts land in typed bronze tables, are cleaned and conformed into silver
tables, and are published as a gold star schema of customers, products and sales,
with data-quality audits and profiles at each layer.
"""
