-- One row per order line whose order, product and customer are known.
SELECT * FROM master_dataset
