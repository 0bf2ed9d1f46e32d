SELECT * FROM model_bundles ORDER BY bundle_id DESC LIMIT 1
