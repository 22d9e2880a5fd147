-- Leaves out the time of the run.
-- uses: report_download
SELECT publisher, count(*) AS total_pdfs, count(size_bytes) AS successful,
       list({'filename': d.filename, 'url': d.url, 'status': status, 'size_bytes': size_bytes}
            ORDER BY source_id) AS files
FROM report_download d JOIN report_sources USING (source_id)
GROUP BY publisher
