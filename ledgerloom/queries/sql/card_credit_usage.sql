SELECT card_id, c.credit_limit::DOUBLE AS credit_limit, c.available_credit::DOUBLE AS available_credit,
       (c.credit_limit - c.available_credit)::DOUBLE AS used_credit,
       CASE WHEN c.credit_limit > 0 THEN used_credit / c.credit_limit END AS utilisation
FROM stgCreditCards c
