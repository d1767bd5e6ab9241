-- Offers, redemptions, discounts and the uplift of sent over held-back offers, per campaign and tier.
WITH current AS (
    SELECT DISTINCT o.*
    FROM shop_orders o
    WHERE o.updated_on = (SELECT max(i.updated_on) FROM shop_orders i WHERE i.order_id = o.order_id)
), offers AS (
    SELECT DISTINCT * FROM bundle_offers
    WHERE customer_id IS NOT NULL AND bundle_tier IS NOT NULL AND held_out IS NOT NULL
      AND offered_on IS NOT NULL AND valid_until IS NOT NULL
), revenue AS (
    SELECT offer_id, sum(total_price) AS revenue
    FROM offers f JOIN current o ON o.customer_id = f.customer_id AND created_on >= offered_on AND created_on < valid_until
    WHERE status = 'completed'
    GROUP BY ALL
), redeemed AS (
    SELECT offer_id, sum(discount) AS discount
    FROM (SELECT DISTINCT * FROM line_promotions)
    GROUP BY ALL
), means AS (
    SELECT campaign_id, bundle_tier, count(*) FILTER (NOT held_out) AS sent, count(*) FILTER (held_out) AS held_out,
           count(d.offer_id) FILTER (NOT held_out) AS redeemed,
           coalesce(sum(discount) FILTER (NOT held_out), 0.0) AS discount,
           avg(coalesce(revenue, 0)) FILTER (NOT held_out) AS sent_mean,
           avg(coalesce(revenue, 0)) FILTER (held_out) AS held_out_mean
    FROM offers f LEFT JOIN revenue r USING (offer_id) LEFT JOIN redeemed d ON d.offer_id = f.offer_id
    GROUP BY ALL
)
SELECT *, (sent_mean - held_out_mean) * sent AS uplift FROM means
