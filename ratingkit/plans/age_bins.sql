SELECT user_id, CASE WHEN age >= 0 AND age < 18 THEN '0-17' WHEN age >= 18 AND age < 25 THEN '18-24' WHEN age >= 25 AND age < 35 THEN '25-34' WHEN age >= 35 AND age < 45 THEN '35-44' WHEN age >= 45 AND age < 55 THEN '45-54' WHEN age >= 55 AND age < 65 THEN '55-64' WHEN age >= 65 AND age < 100 THEN '65+' END AS age_group FROM readers
