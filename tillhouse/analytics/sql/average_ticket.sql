SELECT avg_order_value AS avg_ticket_size FROM kpi_summary
