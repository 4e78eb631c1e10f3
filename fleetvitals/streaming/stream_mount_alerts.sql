-- One alert per listing and mount point.
SELECT host_name, captured_at, mounted_on, max(use_pct) AS use_pct FROM {{mount_point_alerts}} GROUP BY 1, 2, 3
