SELECT *, cal_date::DATE AS service_date,
       list_position(['LUNDI', 'MARDI', 'MERCREDI', 'JEUDI', 'VENDREDI', 'SAMEDI', 'DIMANCHE'],
                     day_name) AS day_number
FROM calendar_days
