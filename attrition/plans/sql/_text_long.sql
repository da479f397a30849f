SELECT column_name, value, lower(regexp_replace("Churn", '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS churn_class
FROM (UNPIVOT (SELECT "customerID", gender, "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
                      "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
                      "Contract", "PaperlessBilling", "PaymentMethod", "TotalCharges", "Notes", "Churn" AS "_label", "Churn"
               FROM customer_snapshot)
      ON "customerID", gender, "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
         "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
         "Contract", "PaperlessBilling", "PaymentMethod", "TotalCharges", "Notes"
      INTO NAME column_name VALUE value)
