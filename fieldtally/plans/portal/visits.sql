SELECT report_id, viewer, visit_time, params, strftime(visit_time, '%Y%m')::INT AS mon
FROM ${visit_log_ingest} WHERE status = 'ok'
