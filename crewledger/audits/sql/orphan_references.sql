SELECT *
FROM (
    SELECT 'worker_profiles.business_unit', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT r.business_unit AS v,
                 NOT EXISTS (FROM business_units t WHERE t.business_unit_code = r.business_unit) AS lost
          FROM worker_profiles r)
    UNION ALL
    SELECT 'hr_workers.approver_id', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT r.approver_id AS v,
                 NOT EXISTS (FROM hr_workers t WHERE t.freelancer_id = r.approver_id) AS lost
          FROM hr_workers r)
    UNION ALL
    SELECT 'internal_records.freelancer_id', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT r.freelancer_id AS v,
                 NOT EXISTS (FROM hr_workers t WHERE t.freelancer_id = r.freelancer_id) AS lost
          FROM internal_records r)
    UNION ALL
    SELECT 'hr_workers.internal_profile_id', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT r.internal_profile_id AS v,
                 NOT EXISTS (FROM applicants t WHERE t.internal_profile_id = r.internal_profile_id) AS lost
          FROM hr_workers r)
    UNION ALL
    SELECT 'record_links.internal_record_id', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT r.internal_record_id AS v,
                 NOT EXISTS (FROM internal_records t WHERE t.internal_record_id = r.internal_record_id) AS lost
          FROM record_links r)
    UNION ALL
    SELECT 'record_links.bank_information_id', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT r.bank_information_id AS v,
                 NOT EXISTS (FROM bank_details t WHERE t.bank_information_id = r.bank_information_id) AS lost
          FROM record_links r)
    UNION ALL
    SELECT 'record_links.address_id', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT r.address_id AS v,
                 NOT EXISTS (FROM addresses t WHERE t.address_id = r.address_id) AS lost
          FROM record_links r)
    UNION ALL
    SELECT 'portal_log.freelancer_id', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT r.freelancer_id AS v,
                 NOT EXISTS (FROM worker_profiles t WHERE t.freelancer_id = r.freelancer_id) AS lost
          FROM portal_log r)
    UNION ALL
    SELECT 'portal_invoices.freelancer_id', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT r.freelancer_id AS v,
                 NOT EXISTS (FROM worker_profiles t WHERE t.freelancer_id = r.freelancer_id) AS lost
          FROM portal_invoices r)
    UNION ALL
    SELECT 'erp_invoices.supplier_id', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT r.supplier_id AS v,
                 NOT EXISTS (FROM portal_log t WHERE t.erp_supplier_id = r.supplier_id) AS lost
          FROM erp_invoices r)
) links (link_name, filled_rows, orphan_rows, orphan_values)
