-- The risk matrix result with Turkish labels.
-- Uses: risk_matrix_classes
SELECT * REPLACE (
    MAP {'Low': 'Düşük', 'Medium': 'Orta', 'High': 'Yüksek', 'Very High': 'Çok Yüksek'}[pof_band]
        AS pof_band,
    MAP {'Low': 'Düşük', 'Medium': 'Orta', 'High': 'Yüksek', 'Critical': 'Kritik'}[matrix_class]
        AS matrix_class
)
FROM risk_matrix_classes
